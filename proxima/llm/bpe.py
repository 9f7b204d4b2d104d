"""Byte-level byte-pair encoding and decoding of whole texts.

Each piece of a text that the split pattern finds is encoded on its own: the
neighbouring pair with the lowest merge rank is merged until no pair is left.
Waiting pairs lie in buckets by rank; a two-level bitmap over the ranks finds the
lowest filled bucket with two find-first-set steps, whatever the piece's length.
Parts form a linked list, and a pair whose parts have changed since it was queued
is stale and skipped. A piece of n bytes so costs about n queue steps, so very
long pieces (a text without spaces) stay cheap.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .batches import Remembered, free_name, strings, text_slices

#: How texts are cut into pieces: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Longer pieces are encoded each time, so that few of them can't fill the memory.
REMEMBERED_LENGTH = 64

#: The bitmap's words hold 2**8 ranks each.
_WORD_SHIFT, _WORD_MASK = 8, 255


class BytePairCodec(Remembered):
    """Encoder and decoder for one table of merge ranks (token bytes to id).

    As a dictionary it holds the packed ids of the pieces encoded last."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.ranks, self.pattern = ranks, pattern
        self._ready = False

    def __reduce__(self):
        return BytePairCodec, (self.ranks, self.pattern)

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        """Reads lines of a base64 token and its rank."""
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def _prepare(self) -> None:
        self._pieces = regex.compile(self.pattern).findall
        self._tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self._tokens[rank] = token
        self._token_array = pa.array(self._tokens, pa.binary())
        self._filled = [0] * ((len(self._tokens) >> _WORD_SHIFT) + 1)
        self._ready = True

    def encode_packed(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if not self._ready:
            self._prepare()
        return b"".join(map(self.__getitem__, self._pieces(text)))

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_packed(text), "<u4").tolist()

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of the given ids. An unknown id raises an IndexError."""
        if not self._ready:
            self._prepare()
        return b"".join(map(self._tokens.__getitem__, ids))

    def decode_lists(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The bytes of each list of ids; null for a null list. The tokens of all
        lists are fetched side by side, and the lists' ends cut them apart."""
        if not self._ready:
            self._prepare()
        tokens = self._token_array.take(ids.flatten())
        starts = np.frombuffer(tokens.buffers()[1], np.int32, len(tokens) + 1, tokens.offset * 4)
        sizes = ids.value_lengths().fill_null(0).to_numpy()
        ends = starts[np.concatenate([[0], np.cumsum(sizes)])]
        decoded = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), tokens.buffers()[2]])
        return pa.compute.if_else(ids.is_valid(), decoded, None) if ids.null_count else decoded

    def compute(self, piece: str) -> bytes:
        ids = self.merge(piece.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def worth_keeping(self, piece: str) -> bool:
        return len(piece) <= REMEMBERED_LENGTH

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one piece."""
        if not self._ready:
            self._prepare()
        ranks, filled, rank_of = self.ranks, self._filled, self.ranks.get
        if piece in ranks:
            return [ranks[piece]]
        n = len(piece)
        after, before = list(range(1, n + 2)), list(range(-1, n + 1))
        pair_rank = [rank_of(piece[i : i + 2], -1) for i in range(n - 1)] + [-1, -1]
        buckets: dict[int, int | list[int]] = {}  # one position, or a heap of several
        top = 0
        changed = enumerate(pair_rank)
        while True:
            for i, rank in changed:  # queue the pairs that are new
                if rank < 0:
                    continue
                if rank not in buckets:
                    buckets[rank] = i
                    filled[rank >> _WORD_SHIFT] |= 1 << (rank & _WORD_MASK)
                    top |= 1 << (rank >> _WORD_SHIFT)
                elif isinstance(buckets[rank], int):
                    buckets[rank] = sorted((buckets[rank], i))
                else:
                    heappush(buckets[rank], i)
            while top:
                word = (top & -top).bit_length() - 1
                bits = filled[word]
                rank = (word << _WORD_SHIFT) + (bits & -bits).bit_length() - 1
                i = buckets[rank]
                if isinstance(i, int) or len(i) == 1:
                    i = i if isinstance(i, int) else i[0]
                    del buckets[rank]
                    filled[word] = bits = bits & (bits - 1)
                    if not bits:
                        top &= top - 1
                else:
                    i = heappop(i)
                if pair_rank[i] == rank:
                    break
            else:
                break
            gone = after[i]
            end = after[i] = after[gone]
            before[end] = i
            pair_rank[gone] = -1
            rank = pair_rank[i] = rank_of(piece[i : after[end]], -1) if end < n else -1
            if i:
                j = before[i]
                pair_rank[j] = rank_of(piece[j:end], -1)
                changed = ((i, rank), (j, pair_rank[j]))
            else:
                changed = ((i, rank),)
        found, i = [], 0
        while i < n:
            found.append(ranks[piece[i : after[i]]])
            i = after[i]
        return found


def id_lists(packed: list[bytes]) -> pa.ListArray:
    """Packed ids as an Arrow list per text."""
    ends = np.cumsum([0, *map(len, packed)], dtype=np.int64) // 4
    ids = pa.array(np.frombuffer(b"".join(packed), "<i4"), pa.int32())
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """The columns ``keep`` of ``docs`` (default: all) and ``token_ids``, the ids
    of the whole text. A null or empty text has no ids; an input column called
    ``token_ids`` is replaced. Rows are neither dropped nor merged."""
    names = [c for c in (docs.columns if keep is None else keep) if c != "token_ids"]
    schema = T.StructType([docs.schema[c] for c in names]).add("token_ids", T.ArrayType(T.IntegerType()))
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, part_text):
            lists = id_lists([shared.value.encode_packed(x) for x in strings(part.column(part_text))])
            yield pa.RecordBatch.from_arrays([*part.columns[: len(names)], lists], names=[*names, "token_ids"])

    part_text = free_name("text", names)
    return docs.select(*(docs[c] for c in names), docs[text].alias(part_text)).mapInArrow(encode, schema)


def encode_and_verify(
    docs: DataFrame, codec: BytePairCodec, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Like :func:`encode_texts`, and decodes the ids again in the same step: also returns
    ``ids_sha256``, the digest of the ids as little-endian unsigned 32-bit integers, and
    ``decoded_sha256``, the digest of the decoded bytes. The latter equals the text's own
    digest if nothing was lost. Each task so holds the vocabulary once."""
    added = ("token_ids", "ids_sha256", "decoded_sha256")
    names = [c for c in (docs.columns if keep is None else keep) if c not in added]
    schema = T.StructType([docs.schema[c] for c in names]).add("token_ids", T.ArrayType(T.IntegerType()))
    schema = schema.add("ids_sha256", T.StringType()).add("decoded_sha256", T.StringType())
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, part_text):
            packed = [shared.value.encode_packed(x) for x in strings(part.column(part_text))]
            lists = id_lists(packed)
            decoded = [sha256(x.as_buffer()).hexdigest() for x in shared.value.decode_lists(lists)]
            ids = [sha256(x).hexdigest() for x in packed]
            yield pa.RecordBatch.from_arrays(
                [*part.columns[: len(names)], lists, pa.array(ids, pa.string()), pa.array(decoded, pa.string())], names=schema.names
            )

    part_text = free_name("text", names)
    return docs.select(*(docs[c] for c in names), docs[text].alias(part_text)).mapInArrow(encode, schema)


def decode_tokens(tokens: DataFrame, codec: BytePairCodec) -> DataFrame:
    """``tokens`` with the column ``decoded``, the bytes that its ``token_ids``
    stand for (binary, since ids need not end at a character). Null ids give null."""
    names = [c for c in tokens.columns if c != "decoded"]
    schema = T.StructType([tokens.schema[c] for c in names]).add("decoded", T.BinaryType())
    shared = tokens.sparkSession.sparkContext.broadcast(codec)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                decoded = shared.value.decode_lists(part.column("token_ids"))
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], names=[*names, "decoded"])

    return tokens.select(*names).mapInArrow(decode, schema)
