"""Exact token counts of texts at every prefix, for one byte-level BPE tokenizer.

The encoding of a piece's prefix ends in exactly one token that fits the encoding
before it, so one pass over the piece gives the last token and the number of
tokens at every prefix, without merging. Two tokens fit when encoding them side
by side gives them back. Questions such as "how many tokens are in the first 500
characters" or "how much of this text fits into 1,024 tokens" then read the
stored counts instead of encoding cut texts again.
"""

from __future__ import annotations

import json
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .batches import Remembered, free_name, strings, text_slices
from .bpe import REMEMBERED_LENGTH, SPLIT_PATTERN

#: Token pairs whose fit is remembered.
REMEMBERED_FITS = 350_000

_NEVER = 1 << 60


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file:
    visible Latin-1 signs for themselves, all other bytes by the next free letter
    from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = (b for b in range(256) if b not in visible)
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PrefixCounts(NamedTuple):
    """The pieces of a text, added tokens among them, and the number of tokens before each
    piece, with the whole text's number at the end."""

    pieces: list[str]
    counts: list[int]


class PrefixCounter(Remembered):
    """Token counts by prefix. As a dictionary it holds the number of tokens of the
    pieces counted last."""

    def __init__(self, merges: list[tuple[bytes, bytes]], special: list[str], pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.merges, self.special, self.pattern = merges, special, pattern
        self._ready = False

    def __reduce__(self):
        return PrefixCounter, (self.merges, self.special, self.pattern)

    @classmethod
    def from_file(cls, path: str) -> PrefixCounter:
        """Reads a tokenizer file in JSON that splits texts by bytes and merges
        pairs in the listed order; its added tokens count as one token each."""
        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        letters = _byte_letters()
        plain = lambda token: bytes(letters[c] for c in token)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in stated["model"]["merges"]]
        return cls(
            [(plain(a), plain(b)) for a, b in pairs], [t["content"] for t in stated["added_tokens"]]
        )

    def _prepare(self) -> None:
        self._pieces = regex.compile(self.pattern).findall
        self._rank = {bytes([b]): b - 256 for b in range(256)}
        self._parts = {}
        for rank, (a, b) in enumerate(self.merges):
            self._rank[a + b] = rank
            self._parts[a + b] = (a, b)
        self._longest = max(map(len, self._rank))
        self._fits: dict[tuple[bytes, bytes], bool] = {}
        longest_first = sorted(self.special, key=len, reverse=True)
        self._split = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})").split if self.special else None
        self._ready = True

    def _fit(self, left: bytes, right: bytes) -> bool:
        """Whether encoding ``left + right`` gives these two tokens again.

        Follows the two parts at the seam back in time, last merge first. They
        would have joined if their own pair came before the merge that used one
        of them up; of equal ranks, the one further left comes first."""
        rank, parts = self._rank, self._parts
        left_until = right_until = _NEVER
        while True:
            joined = rank.get(left + right, _NEVER)
            if joined < left_until and joined <= right_until and joined != _NEVER:
                return False
            if rank[left] > rank[right] and rank[left] >= 0:
                left_until, left = rank[left], parts[left][1]
            elif rank[right] >= 0:
                right_until, right = rank[right], parts[right][0]
            else:
                return True

    def piece_counts(self, piece: bytes) -> array:
        """The number of tokens of every prefix of one piece, by its bytes; entry
        0 is the empty prefix. A prefix that ends inside a character counts too."""
        if not self._ready:
            self._prepare()
        rank, fits = self._rank, self._fits
        counts, last = array("I", [0]), [b""]
        for end in range(1, len(piece) + 1):
            for start in range(max(0, end - self._longest), end):
                token = piece[start:end]
                if token in rank:
                    pair = (last[start], token)
                    fit = fits.get(pair)
                    if fit is None:
                        if len(fits) >= REMEMBERED_FITS:
                            fits.clear()
                        fit = fits[pair] = not start or self._fit(*pair)
                    if fit:
                        counts.append(counts[start] + 1)
                        last.append(token)
                        break
        return counts

    def compute(self, piece: str) -> int:
        return self.piece_counts(piece.encode())[-1]

    def worth_keeping(self, piece: str) -> bool:
        return len(piece) <= REMEMBERED_LENGTH

    def prefix_counts(self, text: str) -> PrefixCounts:
        """The number of tokens up to the end of every piece of the text."""
        if not self._ready:
            self._prepare()
        parts = self._split(text) if self._split else [text]  # added tokens at odd places
        pieces = self._pieces(parts[0])
        counts = list(map(self.__getitem__, pieces))
        for special, part in zip(parts[1::2], parts[2::2]):
            more = self._pieces(part)
            pieces += [special, *more]
            counts += [1, *map(self.__getitem__, more)]
        return PrefixCounts(pieces, list(accumulate(counts, initial=0)))

    def count(self, text: str) -> int:
        """The number of tokens of the whole text."""
        return self.prefix_counts(text).counts[-1]

    def fitting(self, text: str, limit: int, known: PrefixCounts | None = None) -> int:
        """How many characters of ``text`` fit into ``limit`` tokens: the longest
        prefix with no more tokens that ends in the first piece that passes the
        limit, or the whole text if none does. An added token is never cut.
        ``known`` are the text's prefix counts, if there are any yet."""
        pieces, counts = known or self.prefix_counts(text)
        k = bisect_right(counts, limit) - 1  # pieces that fit whole
        if k == len(pieces):
            return len(text)
        start = sum(map(len, pieces[:k]))
        if pieces[k] in self.special:
            return start
        previous = pieces[k - 1] if k and pieces[k - 1] not in self.special else ""
        return start + self._cut(pieces[k], previous, limit, counts[k])

    def _cut(self, piece: str, previous: str, limit: int, before: int) -> int:
        """The longest start of ``piece`` that keeps the count within ``limit``.
        Reads the counts by prefix; only a start that the pattern would split in
        another way, such as white space or a cut contraction, is counted anew."""
        counts, best = self.piece_counts(piece.encode()), 0
        for size in range(1, len(piece) + 1):
            start = piece[:size]
            if previous.isspace() and start.isspace():
                n = before - self[previous] + self[previous + start]
            elif (split := self._pieces(start)) != [start]:
                n = before + sum(map(self.__getitem__, split))
            else:
                n = before + counts[len(start.encode())]
            if n <= limit:
                best = size
        return best


def count_tokens(
    docs: DataFrame, counter: PrefixCounter, limit: int, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """The columns ``keep`` of ``docs`` (default: all) with, for the whole text,
    ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` (more than ``limit`` tokens)
    and ``fitting_chars`` (characters that fit into the limit). A null text counts
    as the empty one, with no tokens. Input columns of these names are replaced."""
    added = {"n_bytes": T.LongType(), "n_tokens": T.LongType(), "over_limit": T.BooleanType(), "fitting_chars": T.LongType()}
    names = [c for c in (docs.columns if keep is None else keep) if c not in added]
    schema = T.StructType([docs.schema[c] for c in names])
    for name, kind in added.items():
        schema = schema.add(name, kind)
    shared = docs.sparkSession.sparkContext.broadcast(counter)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, part_text):
            texts = strings(part.column(part_text))
            counts, fitting = [], []
            for x in texts:
                known = shared.value.prefix_counts(x)
                counts.append(known.counts[-1])
                fitting.append(len(x) if counts[-1] <= limit else shared.value.fitting(x, limit, known))
            yield pa.RecordBatch.from_arrays(
                [
                    *(part.column(i) for i in range(len(names))),
                    pa.array([len(x.encode()) for x in texts], pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array([n > limit for n in counts], pa.bool_()),
                    pa.array(fitting, pa.int64()),
                ],
                names=schema.names,
            )

    part_text = free_name("text", names)
    return docs.select(*(docs[c] for c in names), docs[text].alias(part_text)).mapInArrow(count, schema)
