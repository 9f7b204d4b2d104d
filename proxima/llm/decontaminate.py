"""Benchmark passages inside training documents, found by greedy string tiling.

A document and a benchmark item that share five-word runs are compared by tiles:
the longest common run is marked, then the longest one among the words not marked
yet, and so on down to five words. The share of the item's words under tiles is its
coverage. Since tiles may lie in any order, a passage whose sentences were moved
about is found as well as an exact copy.

The items are the query set: they are sent to the tasks in blocks of bounded size, one
block after another, and each document is compared with all items of a block at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut_lineage
from .batches import WordHashes, free_name, split_words, text_slices, utf8, whole_windows, window_hashes

#: Words in the shortest tile. So few words in a row occur by chance, so an item with fewer
#: matches only a document that consists of it.
LEAST_TILE = 5
#: Share of an item's words that must lie under tiles.
COVERAGE = 0.8
#: Bytes of item texts that one pass over the documents compares with.
BLOCK_BYTES = 16 << 20

#: Signs count as spaces and capital ASCII letters as small ones when texts are compared.
_PLAIN = bytes(32 if chr(b) in punctuation else ord(chr(b).lower()) if b < 128 else b for b in range(256))
_FILTER_BITS = 22
#: Places in items that are looked at together while candidates are counted.
PLACES_AT_ONCE = 1_000_000


def _places(free: np.ndarray, n: int) -> np.ndarray:
    """Where ``n`` words in a row are free."""
    taken = np.concatenate([[0], np.cumsum(~free)])
    return np.flatnonzero(taken[n:] == taken[: len(taken) - n])


def tiled_words(item: np.ndarray, doc: np.ndarray) -> int:
    """How many words of ``item`` greedy string tiling covers with runs of ``doc``.

    The longest length at which both have a common run of free words is found by rolling
    hashes of all runs of a length; then all runs of that length are marked, from left to
    right. Memory grows with the two texts, however repetitive they are."""
    in_item, in_doc = np.ones(len(item), bool), np.ones(len(doc), bool)

    def common(n: int) -> tuple[np.ndarray, ...]:
        i, j = _places(in_item, n), _places(in_doc, n)
        a, b = window_hashes(item, n)[i], window_hashes(doc, n)[j]
        shared = np.isin(b, a)
        return i, a, j[shared], b[shared]

    longest = min(len(item), len(doc))
    while longest >= LEAST_TILE:
        low, high, found = LEAST_TILE - 1, longest, None  # a common run of `low` words is known
        probe = high
        while low < high:
            runs = common(probe)
            if len(runs[2]):
                low, found = probe, runs
            else:
                high = probe - 1
            probe = (low + high + 1) // 2
        if found is None:
            break
        i, a, j, b = found
        order = np.argsort(b, kind="stable")
        j, b = j[order], b[order]
        next_place: dict[int, int] = {}  # in j, for runs that the item repeats
        for start, run in zip(i.tolist(), a.tolist()):
            if not in_item[start : start + low].all():
                continue
            at = next_place.get(run)
            at = int(np.searchsorted(b, np.uint64(run))) if at is None else at
            while at < len(b) and b[at] == run:
                place = int(j[at])
                at += 1
                if in_doc[place : place + low].all() and (item[start : start + low] == doc[place : place + low]).all():
                    in_item[start : start + low] = in_doc[place : place + low] = False
                    break
            next_place[run] = at
        longest = low - 1
    return int((~in_item).sum())


class ItemIndex:
    """Benchmark items with the places of their five-word runs."""

    def __init__(self, ids: list, texts: list[bytes]):
        self.ids = ids
        self.words, self.starts = split_words([x.translate(_PLAIN) for x in texts], WordHashes())
        runs = window_hashes(self.words, LEAST_TILE)
        at = np.flatnonzero(whole_windows(self.starts, LEAST_TILE, len(runs)))
        self.at = at[np.argsort(runs[at], kind="stable")]
        self.runs = runs[self.at]
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.runs >> np.uint64(64 - _FILTER_BITS)] = True
        self.short: dict[bytes, list[int]] = {}
        for i in np.flatnonzero((np.diff(self.starts) > 0) & (np.diff(self.starts) < LEAST_TILE)).tolist():
            self.short.setdefault(self.words[self.starts[i] : self.starts[i + 1]].tobytes(), []).append(i)

    def candidates(self, words: np.ndarray, starts: np.ndarray, coverage: float) -> Iterator[tuple[int, int]]:
        """Texts and items that share enough runs to reach ``coverage``."""
        runs = window_hashes(words, LEAST_TILE)
        hits = np.flatnonzero(self.maybe[runs >> np.uint64(64 - _FILTER_BITS)])
        hits = hits[whole_windows(starts, LEAST_TILE, len(runs))[hits]]
        text, runs = np.searchsorted(starts, hits, "right") - 1, runs[hits]
        order = np.lexsort((runs, text))
        text, runs = text[order], runs[order]
        once = np.concatenate([[True], (text[1:] != text[:-1]) | (runs[1:] != runs[:-1])])[: len(text)]
        text, runs = text[once], runs[once]  # each run of a text once, so no item place counts twice
        low, high = (np.searchsorted(self.runs, runs, side) for side in ("left", "right"))
        n = high - low
        first_of_text = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]])[: len(text)])
        part = (np.cumsum(n) - n)[first_of_text] // PLACES_AT_ONCE
        cuts = [*first_of_text[np.flatnonzero(np.diff(part, prepend=-1))].tolist(), len(text)]
        lengths = np.diff(self.starts)
        for a, b in zip(cuts, cuts[1:]):
            m = n[a:b]
            item_at = self.at[np.repeat(low[a:b] - np.cumsum(m) + m, m) + np.arange(m.sum())]
            item = np.searchsorted(self.starts, item_at, "right") - 1
            both, shared = np.unique(np.repeat(text[a:b], m) * len(self.ids) + item, return_counts=True)
            enough = shared * LEAST_TILE >= coverage * lengths[both % len(self.ids)]
            yield from (divmod(x, len(self.ids)) for x in both[enough].tolist())

    def matches(self, words: np.ndarray, starts: np.ndarray, coverage: float) -> dict[int, list[tuple]]:
        """For each text with matches: the items covered well enough, and how far."""
        found: dict[int, list[tuple]] = {}
        for t, i in self.candidates(words, starts, coverage):
            item = self.words[self.starts[i] : self.starts[i + 1]]
            covered = tiled_words(item, words[starts[t] : starts[t + 1]])
            if covered >= coverage * len(item):
                found.setdefault(t, []).append((self.ids[i], covered / len(item)))
        if self.short:
            for t in np.flatnonzero(np.diff(starts) < LEAST_TILE).tolist():
                for i in self.short.get(words[starts[t] : starts[t + 1]].tobytes(), ()):
                    found.setdefault(t, []).append((self.ids[i], 1.0))
        return found


def benchmark_matches(
    docs: DataFrame, items: DataFrame, text: str = "text", keep: list[str] | None = None, coverage: float = COVERAGE
) -> DataFrame:
    """The columns ``keep`` of ``docs`` (default: all) with ``matches``, an array of
    ``item_id`` and ``coverage`` of every row of ``items`` (``item_id``, ``text``)
    that the document holds to at least ``coverage``. The array is empty for a clean
    document, and for a null or empty text. An input column ``matches`` is replaced."""
    names = [c for c in (docs.columns if keep is None else keep) if c != "matches"]
    own_text = free_name("text", names)
    match = T.StructType([T.StructField("item_id", items.schema["item_id"].dataType), T.StructField("coverage", T.DoubleType())])
    schema = T.StructType([docs.schema[c] for c in names]).add(own_text, T.StringType()).add("matches", T.ArrayType(match))
    context = docs.sparkSession.sparkContext
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    found = docs.select(*(docs[c] for c in names), docs[text].alias(own_text), F.array().cast(schema["matches"].dataType).alias("matches"))

    def compare(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes = WordHashes()
            for part in text_slices(batches, own_text, 4 << 20):
                texts = [x.translate(_PLAIN) for x in utf8(part.column(own_text))]
                new = index.value.matches(*split_words(texts, hashes), coverage)
                column = part.column(len(names) + 1)
                if new:
                    rows = column.to_pylist()
                    for t, items_here in new.items():
                        rows[t] = rows[t] + [{"item_id": i, "coverage": c} for i, c in items_here]
                    column = pa.array(rows, column.type)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], column], names=schema.names)

        return run

    for block in range(blocks):
        mine = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        index = ItemIndex([r.item_id for r in mine], [(r.text or "").encode() for r in mine])
        found = found.mapInArrow(compare(context.broadcast(index)), schema)
        if block < blocks - 1:  # written, so that a task holds one block at a time
            found = cut_lineage(found)
    return found.drop(own_text)
