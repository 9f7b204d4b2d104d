"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints at most ``r`` bits apart have a common value within ``r/2``
flips of each. Every fingerprint therefore stands for all values in that ball, and
values reached from two fingerprints link them. Sending all 2,081 values of a
ball (``r`` = 4) through a shuffle would cost 200 times the fingerprints, so a
fingerprint is sent once to every key, the leading bits of a value, that its ball
reaches (29 for 7 leading bits), and the task that holds the key forms the values
below it. The number of leading bits follows the number of fingerprints, so
each group stays small; a group that many similar fingerprints crowd is divided
further by parity bits of the values.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, comb, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from ..operators.components import connected_components
from ..operators.sizing import broadcast_if_small
from ..session import cut_lineage
from .batches import text_slices, utf8

BITS = 64
#: Values that one group forms in memory (8 bytes each, and as much again to sort them).
VALUES_PER_GROUP = 3_000_000
#: Seed of the shingle hash.
HASH_SEED = 42


def simhash(text: bytes, words_per_shingle: int) -> int:
    """The fingerprint of one text: each bit is set if it is set in over half the
    hashes of the text's word shingles, repeats included. A text with fewer words
    is one shingle; a text without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(words_per_shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    n = len(words) - size + 1
    hashes = np.fromiter((xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8", n)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, n, 65_536):
        bits = np.unpackbits(hashes[start : start + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words_per_shingle: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row.
    Only ASCII letters are lower-cased; a null text counts as the empty one."""
    schema = T.StructType([T.StructField("doc_id", docs.schema[doc_id].dataType)]).add("fingerprint", T.LongType())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "_text"):
            prints = [simhash(x, words_per_shingle) for x in utf8(part.column("_text"))]
            signed = np.array(prints, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(signed)], names=schema.names)

    return docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("_text")).mapInArrow(measure, schema)


def _flips(bits: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """All patterns of at most ``most`` flipped bits out of the lowest ``bits``, and their sizes."""
    found = [(sum(1 << b for b in c), n) for n in range(most + 1) for c in combinations(range(bits), n)]
    return np.array([f for f, _ in found], np.uint64), np.array([n for _, n in found], np.uint64)


def _parities(values: np.ndarray, splits: int) -> np.ndarray:
    """A number of ``splits`` bits for each value; flipping a set of bits changes it
    in the same way for every value."""
    found = np.zeros(len(values), np.int64)
    for i in range(splits):
        mask = np.uint64((0x9E3779B97F4A7C15F39CC0605CEDC835 >> 7 * i) & (2**BITS - 1))
        found |= (np.bitwise_count(values & mask).astype(np.int64) & 1) << i
    return found


def links_in_group(prints: np.ndarray, key: int, key_bits: int, splits: int, part: int, distance: int) -> np.ndarray:
    """Links (two columns of fingerprints) that connect all fingerprints with a
    common value under ``key`` at a sum of flips of at most ``distance``. Each
    fingerprint is linked to one other at most, so a dense group makes few rows."""
    low_bits, half = BITS - key_bits, (distance + 1) // 2
    spent = np.bitwise_count((prints >> np.uint64(low_bits)) ^ np.uint64(key)) if key_bits else np.zeros(len(prints), int)
    patterns, sizes = _flips(low_bits, half)
    low = prints & np.uint64((1 << low_bits) - 1)
    own, change = _parities(low, splits), _parities(patterns, splits)
    values, ranks = [], []
    for used in range(half + 1):
        for parity in range(1 << splits):
            at = np.flatnonzero((spent == used) & (own == parity))
            which = np.flatnonzero((sizes <= half - used) & (change == parity ^ part))
            if len(at) and len(which):
                values.append((low[at, None] ^ patterns[None, which]).ravel())
                weight = np.broadcast_to(sizes[which] + np.uint64(used), (len(at), len(which))).ravel()
                ranks.append(weight << np.uint64(40) | np.repeat(at, len(which)).astype(np.uint64))
    if not values:
        return np.empty((0, 2), np.uint64)
    values, ranks = np.concatenate(values), np.concatenate(ranks)
    order = np.argsort(values)
    values = values[order]
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    shared = np.diff(np.append(starts, len(values))) > 1
    if not shared.any():
        return np.empty((0, 2), np.uint64)
    ranks = ranks[order]
    first = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(values))))
    near = (first != ranks) & ((first >> np.uint64(40)) + (ranks >> np.uint64(40)) <= distance)
    index = np.uint64((1 << 40) - 1)
    a, b = (first[near] & index).astype(np.int64), (ranks[near] & index).astype(np.int64)
    root = np.arange(len(prints))
    while True:  # each fingerprint takes the smallest index it is linked to
        lowest = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], lowest)
        np.minimum.at(new, root[b], lowest)
        new = new[new]
        if (new == root).all():
            break
        root = new
    linked = np.flatnonzero(root != np.arange(len(prints)))
    return np.stack([prints[linked], prints[root[linked]]], axis=1)


def linked_fingerprints(prints: DataFrame, distance: int, name: str = "fingerprint") -> DataFrame:
    """Links ``a``, ``b`` between the distinct ``fingerprint`` values of ``prints``
    that join exactly those which chains of steps of at most ``distance`` bits join.
    Links give the values of the column ``name``, which must differ and not be null."""
    distinct = cut_lineage(prints.select("fingerprint", F.col(name).alias("name")).distinct())
    ends = T.StructType([T.StructField(end, distinct.schema["name"].dataType) for end in "ab"])
    half = (distance + 1) // 2
    ball = sum(comb(BITS, i) for i in range(half + 1))
    key_bits = min(24, max(1, ceil(log2(max(1, distinct.count() * ball / VALUES_PER_GROUP)))))
    patterns, sizes = _flips(key_bits, half)
    formed = [sum(comb(BITS - key_bits, i) for i in range(half - int(n) + 1)) for n in sizes]
    reached = F.explode(F.array(*(F.struct(F.lit(int(p)).alias("flip"), F.lit(n).alias("formed")) for p, n in zip(patterns, formed))))
    keyed = distinct.select("fingerprint", "name", reached.alias("r")).select(
        "fingerprint",
        "name",
        F.shiftrightunsigned("fingerprint", BITS - key_bits).bitwiseXOR(F.col("r.flip")).alias("key"),
        F.col("r.formed").alias("formed"),
    )
    crowded = (
        keyed.groupBy("key").agg(F.sum("formed").alias("n")).filter(F.col("n") > 2 * VALUES_PER_GROUP)
        .select("key", F.least(F.lit(12), F.ceil(F.log2(F.col("n") / VALUES_PER_GROUP))).cast("int").alias("splits"))
    )
    dealt = (
        keyed.select("key", "fingerprint", "name")
        .join(broadcast_if_small(crowded), "key", "left")
        .withColumn("splits", F.coalesce("splits", F.lit(0)))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.pow(F.lit(2), F.col("splits")).cast("int") - 1)))
    )

    def link(group: tuple, rows: pa.Table) -> pa.Table:
        key, splits, part = (x.as_py() for x in group)
        values = rows.column("fingerprint").to_numpy().view(np.uint64)
        order = np.argsort(values)
        found = order[np.searchsorted(values[order], links_in_group(values[order], key, key_bits, splits, part, distance))]
        return pa.table({end: rows.column("name").take(pa.array(found[:, i])) for i, end in enumerate(ends.names)})

    return dealt.groupBy("key", "splits", "part").applyInArrow(link, ends).distinct()


def near_duplicates(
    docs: DataFrame, words_per_shingle: int, distance: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Rows belong together when a chain of fingerprints, each at most ``distance``
    bits from the next, joins them; ``component_id`` is the smallest id in the
    component (null if all its ids are null). Repeated rows give repeated rows."""
    prints = cut_lineage(fingerprints(docs, words_per_shingle, doc_id, text))
    # Fingerprints are named by their smallest id, those without one last, so the smallest
    # name of a component holds its smallest id.
    lowest = F.min("doc_id")
    named = cut_lineage(prints.groupBy("fingerprint").agg(
        F.struct(lowest.isNull().alias("no_id"), lowest.alias("doc_id"), F.col("fingerprint")).alias("name")))
    roots = connected_components(linked_fingerprints(named, distance, "name")).select(
        F.col("node.fingerprint").alias("fingerprint"), F.col("root.doc_id").alias("component_id"), F.lit(True).alias("linked"))
    by_print = named.join(roots, "fingerprint", "left").select(
        "fingerprint", F.when(F.col("linked"), F.col("component_id")).otherwise(F.col("name.doc_id")).alias("component_id"))
    return prints.join(by_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
