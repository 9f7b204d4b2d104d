"""Helpers for work on Arrow batches of texts inside tasks: slices of bounded
size, word splitting, word hashes and hashes of word windows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from sys import getsizeof

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

#: Text bytes worked on at a time in a task. One longer text is a slice of its own.
SLICE_BYTES = 8 << 20
#: See :class:`Remembered`.
REMEMBERED_BYTES = 64 << 20


def free_name(name: str, taken: Iterable[str]) -> str:
    """``name`` with as many leading underscores as it takes to differ from all of ``taken``,
    upper and lower case alike."""
    used = {x.lower() for x in taken}
    while name.lower() in used:
        name = f"_{name}"
    return name


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``max_bytes`` of text each, so
    the memory of a task does not depend on how Spark cuts its batches."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        part = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def utf8(column: pa.Array) -> list[bytes]:
    """Each text as UTF-8; a null text counts as the empty one."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def strings(column: pa.Array) -> list[str]:
    """Each text as a string; a null text counts as the empty one."""
    return [x or "" for x in column.to_pylist()]


class Remembered(dict):
    """Values computed on first use. Keeps those used last, between one and two times
    :data:`REMEMBERED_BYTES` of them, so memory stays bounded and frequent keys stay
    known."""

    def __init__(self):
        super().__init__()
        self._older, self._bytes = {}, 0

    def compute(self, key):
        raise NotImplementedError

    def worth_keeping(self, key) -> bool:
        return True

    def __missing__(self, key):
        value = self._older.get(key)
        if value is None:
            value = self.compute(key)
        if self.worth_keeping(key):
            self._bytes += getsizeof(key) + getsizeof(value) + 100  # and a place in the table
            if self._bytes > REMEMBERED_BYTES:
                self._older, self._bytes = dict(self), 0
                self.clear()
            self[key] = value
        return value


class WordHashes(Remembered):
    """The 64-bit hash of each word."""

    def compute(self, word: bytes) -> int:
        return xxh64_intdigest(word)

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def split_words(texts: list[bytes], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words
    start (one more entry than texts). Words are separated by ASCII white space."""
    counts, parts = [0], []
    for text in texts:
        words = text.split()
        counts.append(len(words))
        parts.append(hashes.of(words))
    return (np.concatenate(parts) if parts else np.empty(0, np.uint64)), np.cumsum(counts)


def scrambled(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values that spreads every input bit."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive word hashes, built by
    doubling: a run is two shorter runs side by side."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    total, run, size, covered = None, words, 1, 0
    while True:
        if length & size:
            part = run[covered : covered + len(words) - length + 1]
            total = part.copy() if total is None else total * np.uint64(0xD6E8FEB86659FD93) + part
            covered += size
        if size * 2 > length:
            return scrambled(total)
        run = scrambled(run[: len(run) - size] * np.uint64(0xC2B2AE3D27D4EB4F) + run[size:])
        size *= 2


def whole_windows(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of the ``n`` windows of :func:`window_hashes` lie inside one text."""
    inside = np.ones(n, bool)
    for end in starts[1:-1]:
        inside[max(0, end - length + 1) : end] = False
    return inside


def covered_words(found: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Which words lie in a window that ``found`` (one flag per window start) marks."""
    steps = np.zeros(n_words + 1, np.int32)
    at = np.flatnonzero(found)
    steps[at] += 1
    np.subtract.at(steps, at + length, 1)
    return np.cumsum(steps[:-1]) > 0


def sums_by_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of one value per word over each text."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[starts[1:]] - total[starts[:-1]]
