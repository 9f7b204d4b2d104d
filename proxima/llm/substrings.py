"""Removal of passages that the corpus holds more than once.

The corpus is its own reference, cut into blocks: the texts that a task reads together,
and the windows of ``min_words`` words that meet by their seeds. Each block is indexed, and
its texts are parsed greedily into factors, the longest runs that the block holds elsewhere
too (a relative Lempel-Ziv parse). Factors shorter than a window are no duplicates.

A window is looked up where its seed lives, the smallest hash of the ten-word runs
inside it. Neighbouring windows mostly share a seed, so they travel together as one
row of 8 bytes a window, and equal windows always meet. Windows that a task sees
twice are settled there and sent once. Windows under very frequent seeds are dealt
out by their own hash instead, so no seed's group grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut_lineage
from .batches import WordHashes, split_words, text_slices, utf8, whole_windows, window_hashes

#: Words in the runs that seeds are chosen from.
SEED_WORDS = 10
#: Windows compared at a time in a task.
WINDOWS_AT_ONCE = 1_000_000
#: A seed is frequent if it starts more rows than this (or one in 10,000 documents) ...
FREQUENT_ROWS = 10_000
#: ... by the share of documents that is looked at to find such seeds. It only
#: steers where windows are compared, never which.
FREQUENT_SAMPLE = 0.01

_FACTORS = "row_key long, start int, n_words int, other_key long, other_start int"


def _seeds(words: np.ndarray, min_words: int) -> np.ndarray:
    """For each window, the smallest hash of the shorter runs inside it."""
    runs = window_hashes(words, min(SEED_WORDS, min_words))
    width = min_words - min(SEED_WORDS, min_words) + 1
    smallest, size = runs, 1
    while size * 2 <= width:
        smallest = np.minimum(smallest[:-size], smallest[size:])
        size *= 2
    rest = width - size
    return np.minimum(smallest[: len(smallest) - rest], smallest[rest:]) if rest else smallest


def _runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs that begin where ``breaks`` is set."""
    starts = np.flatnonzero(breaks)
    return starts, np.diff(np.append(starts, len(breaks)))


class Factors(NamedTuple):
    """Factors of a block: indexes of their first windows, how many windows each has, and
    where in the block the same windows follow each other too."""

    starts: np.ndarray
    lengths: np.ndarray
    others: np.ndarray


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """The rank of each key among the different ones, and their number."""
    values, ranks = np.unique(keys, return_inverse=True)
    return ranks.astype(np.int32), len(values)


def parse(windows: np.ndarray, breaks: np.ndarray) -> Factors:
    """Factor the texts of a block greedily against the block itself.

    ``windows`` are hashes of word windows; ``breaks`` is set where a window does not follow
    the one before it in the same text. From left to right, each factor is the longest run
    of windows that also occurs elsewhere in the block. The next factor starts with the
    next window, so it overlaps the last one by all words of a window but one, and a
    repeated window that crosses the boundary of two factors is not lost."""
    ranks, counts = np.unique(windows, return_inverse=True, return_counts=True)[1:]
    mine = np.flatnonzero(counts[ranks] > 1)
    if not len(mine):
        return Factors(mine, mine, mine)
    run_of = np.cumsum(breaks)[mine]
    starts, sizes = _runs(np.concatenate([[True], (np.diff(mine) != 1) | (np.diff(run_of) != 0)]))
    ends, here = np.repeat(starts + sizes, sizes), np.arange(len(mine))
    # Ranks of runs of 1, 2, 4, ... windows, shorter ones at the end of a text.
    ranks, n = _ranks(ranks[mine])
    levels = [ranks]
    while n < len(mine) and 1 << (len(levels) - 1) < sizes.max():
        after = here + (1 << (len(levels) - 1))
        inside = after < ends
        keys = levels[-1].astype(np.int64) * (len(mine) + 1)
        keys[inside] += levels[-1][after[inside]] + 1
        ranks, n = _ranks(keys)
        levels.append(ranks)
    # The longest match of a run is with a neighbour in sorted order.
    order = np.argsort(levels[-1], kind="stable")
    a, b = order[:-1], order[1:]
    equal = np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        open_ = np.flatnonzero((a + equal < ends[a]) & (b + equal < ends[b]))
        same = levels[level][(a + equal)[open_]] == levels[level][(b + equal)[open_]]
        equal[open_[same]] += 1 << level
    equal = np.minimum(equal, ends[a] - a)
    lengths, others = np.zeros(len(mine), np.int64), np.zeros(len(mine), np.int64)
    lengths[b], others[b] = equal, a
    longer = equal > lengths[a]
    lengths[a[longer]], others[a[longer]] = equal[longer], b[longer]

    found, at = [], starts
    while len(at):
        found.append(at)
        after = at + lengths[at]
        at = after[after < ends[at]]
    found = np.sort(np.concatenate(found))
    return Factors(mine[found], lengths[found], mine[others[found]])


def _keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Row keys and texts. Rows that agree in both id and text share a key, and so
    do their duplicates."""
    return docs.select(F.xxhash64(docs[doc_id], docs[text]).alias("row_key"), docs[text].alias("_text"))


def _frequent_seeds(keyed: DataFrame, min_words: int) -> np.ndarray:
    """Sorted seeds whose groups would be large; their number is bounded by 10,000
    times the mean number of seeds in a document."""

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in text_slices(batches, "_text", 4 << 20):
            words, starts = split_words(utf8(part.column("_text")), hashes)
            at = np.flatnonzero(whole_windows(starts, min_words, max(0, len(words) - min_words + 1)))
            if not len(at):
                continue
            found = _seeds(words, min_words)[at]
            kept = found[np.concatenate([[True], found[1:] != found[:-1]])]
            values, counts = np.unique(kept, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], names=["seed", "n"])

    least = FREQUENT_SAMPLE * max(FREQUENT_ROWS, keyed.count() / 10_000)
    sample = keyed.sample(FREQUENT_SAMPLE, seed=1).mapInArrow(seeds, "seed long, n long")
    rows = sample.groupBy("seed").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).select("seed").collect()
    return np.sort(np.array([r.seed for r in rows], np.int64).view(np.uint64))


def duplicate_factors(docs: DataFrame, min_words: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Runs of word windows that each occur at another place of the corpus.

    ``row_key`` names the document (see :func:`remove_duplicates`), ``start`` and
    ``n_words`` the factor in words; ``other_key`` and ``other_start`` tell where
    its first window occurs too. Factors may touch or overlap; together they cover
    exactly the words of all repeated windows of ``min_words`` words."""
    keyed = _keyed(docs, doc_id, text)
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent_seeds(keyed, min_words))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in text_slices(batches, "_text", 4 << 20):
            keys = part.column("row_key").to_numpy()
            words, starts = split_words(utf8(part.column("_text")), hashes)
            windows = window_hashes(words, min_words)
            at = np.flatnonzero(whole_windows(starts, min_words, len(windows)))
            if not len(at):
                continue
            windows, seeds = windows[at], _seeds(words, min_words)[at]
            text_of = np.searchsorted(starts, at, "right") - 1
            place = (at - starts[text_of]).astype(np.int32)
            a, size, b = parse(windows, np.concatenate([[True], np.diff(at) != 1]))
            if len(a):  # this slice is a block of its own
                yield _rows(
                    keys[text_of[a]], keys[text_of[a]], place[a], size + min_words - 1, keys[text_of[b]], place[b], None, None
                )
            mine = np.sort(np.unique(windows, return_index=True)[1])  # each window once
            routes = seeds[mine]
            if len(frequent.value):
                routes = np.where(np.isin(routes, frequent.value), windows[mine], routes)
            first, size = _runs(np.concatenate([[True], (np.diff(at[mine]) != 1) | (routes[1:] != routes[:-1])]))
            a = mine[first]
            yield _rows(routes[first].view(np.int64), keys[text_of[a]], place[a], size, None, None, windows[mine], size)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_routes(batches):
            settled = rows.filter(pa.compute.is_valid(rows.column("other_key")))
            yield from settled.drop_columns(["route", "windows"]).to_batches()
            rows = rows.filter(pa.compute.is_valid(rows.column("windows"))).combine_chunks()
            if not rows.num_rows:
                continue
            size = rows.column("n_words").to_numpy()
            windows = np.frombuffer(b"".join(rows.column("windows").to_pylist()), np.uint64)
            row = np.repeat(np.arange(len(size)), size)
            place = np.arange(len(windows)) - np.repeat(np.cumsum(size) - size, size)
            a, n, b = parse(windows, place == 0)
            keys, start = rows.column("row_key").to_numpy(), rows.column("start").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys[row[a]]), pa.array((start[row[a]] + place[a]).astype(np.int32)),
                    pa.array((n + min_words - 1).astype(np.int32)),
                    pa.array(keys[row[b]]), pa.array((start[row[b]] + place[b]).astype(np.int32)),
                ],
                names=["row_key", "start", "n_words", "other_key", "other_start"],
            )

    rows = keyed.mapInArrow(index, f"route long, {_FACTORS}, windows binary")
    return rows.repartition("route").sortWithinPartitions("route").mapInArrow(look_up, _FACTORS)


def _rows(route, key, start, n, other_key, other_start, windows, sizes) -> pa.RecordBatch:
    """Settled factors, or runs of windows to look up (their hashes side by side)."""
    ints = lambda x: pa.nulls(len(route), pa.int32()) if x is None else pa.array(np.asarray(x, np.int32))
    if windows is None:
        packed = pa.nulls(len(route), pa.binary())
    else:
        ends = np.concatenate([[0], np.cumsum(sizes * 8)]).astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), len(route), [None, pa.py_buffer(ends), pa.py_buffer(windows.tobytes())])
    others = pa.nulls(len(route), pa.int64()) if other_key is None else pa.array(other_key)
    return pa.RecordBatch.from_arrays(
        [pa.array(route), pa.array(key), ints(start), ints(n), others, ints(other_start), packed],
        names=["route", "row_key", "start", "n_words", "other_key", "other_start", "windows"],
    )


def _whole_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by route in tables of bounded size. Where a table ends inside a route,
    the next one starts with each different row of windows that the route has had so far,
    so equal windows still meet."""
    waiting, size, carried = [], 0, 0
    for batch in batches:
        if size >= max(WINDOWS_AT_ONCE, 2 * carried) and batch.num_rows:
            routes, last = batch.column("route").to_numpy(), waiting[-1].column("route")[-1].as_py()
            cut = int(np.searchsorted(routes, last, "right"))
            table = pa.Table.from_batches([*waiting, batch.slice(0, cut)])
            yield table
            waiting, batch = [], batch.slice(cut)
            if not batch.num_rows:
                table = table.filter((pa.compute.field("route") == last) & pa.compute.field("windows").is_valid()).combine_chunks()
                codes = table.column("windows").combine_chunks().dictionary_encode()
                codes = codes.combine_chunks() if isinstance(codes, pa.ChunkedArray) else codes
                waiting = table.take(np.sort(np.unique(codes.indices.to_numpy(), return_index=True)[1])).to_batches()
            size = carried = sum(pa.compute.sum(b.column("n_words")).as_py() or 0 for b in waiting)
        if batch.num_rows:
            waiting.append(batch)
            size += pa.compute.sum(batch.column("n_words")).as_py() or 0
    if waiting:
        yield pa.Table.from_batches(waiting)


def remove_duplicates(
    docs: DataFrame, min_words: int, doc_id: str = "doc_id", text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """The columns ``keep`` of ``docs`` (default: all) with ``n_words``,
    ``n_removed`` and ``kept``: the text's words, separated by ASCII white space,
    without those in a window of ``min_words`` words that also starts anywhere else
    in the corpus, joined by one space.

    All copies of a passage go, the first one too, since windows are judged on the
    input. A null text has no words. Input columns of the new names are replaced.
    Rows are neither dropped nor merged, also where ids are null or repeated."""
    names = [c for c in (docs.columns if keep is None else keep) if c not in ("n_words", "n_removed", "kept")]
    schema = T.StructType([docs.schema[c] for c in names])
    schema = schema.add("n_words", T.LongType()).add("n_removed", T.LongType()).add("kept", T.StringType())
    spans = duplicate_factors(docs, min_words, doc_id, text).groupBy(F.col("row_key").alias("_key"))
    spans = cut_lineage(spans.agg(F.collect_set(F.struct("start", "n_words")).alias("_spans")))
    rows = docs.select(
        *(docs[c] for c in names), docs[text].alias("_text"), F.xxhash64(docs[doc_id], docs[text]).alias("_key")
    )
    rows = rows.join(spans, "_key", "left").select(*names, "_text", "_spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "_text"):
            totals, removed, kept = [], [], []
            for text_bytes, spans_here in zip(utf8(part.column("_text")), part.column("_spans").to_pylist()):
                words = text_bytes.split()
                left, end = [], 0
                for span in sorted((s["start"], s["n_words"]) for s in spans_here or ()):
                    left += words[end : span[0]]
                    end = max(end, sum(span))
                left += words[end:]
                totals.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left))
            yield pa.RecordBatch.from_arrays(
                [
                    *(part.column(i) for i in range(len(names))),
                    pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()),
                ],
                names=schema.names,
            )

    return rows.mapInArrow(cut, schema)
