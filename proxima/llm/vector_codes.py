"""Short codes for vectors: each vector is cut into parts, and each part becomes the
index of the nearest entry of its position's codebook.

Codebooks are learnt by alternating assignment and averaging. All arithmetic is on
integers, so codes and codebooks are the same whatever the number of tasks.

The nearest entries of a part depend mostly on the region it lies in. A part is hashed
to the cell of a coarse grid; the first time a task meets a cell, it finds the entries
that can be nearest anywhere in it: an entry whose least distance to the cell exceeds
another one's greatest distance is dominated and left out. Later parts of the cell are
compared with the remaining entries only, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.sizing import broadcast_if_small
from ..session import cut_lineage
from .batches import free_name, scrambled

#: A component becomes the integer floor(SCALE * x).
SCALE = 256
#: Components from this size on count as not finite: squared errors would not fit 64 bits.
LARGEST = 2.0**19
#: Vectors worked on at a time.
SLICE_ROWS = 4096
#: Cells that a task remembers.
REMEMBERED_CELLS = 200_000


class NearestEntries:
    """Finds the nearest codebook entry of every part, ties to the lower index.

    ``codebooks`` holds integers by part, entry and position within the part."""

    def __init__(self, codebooks: np.ndarray):
        self.codebooks = codebooks
        parts, entries, width = codebooks.shape
        spread = codebooks.std(axis=1).mean() if entries else 0.0
        # Cells about half as wide as the entries are spread keep lists and their number short.
        self.shift = np.int64(max(0, round(np.log2(spread / 2 + 1))))
        self._clear()

    def _clear(self) -> None:
        parts, entries, width = self.codebooks.shape
        self.known: dict[int, int] = {}
        self.cells = np.empty((0, width + 1), np.int64)  # part and grid coordinates
        self.near = np.empty((0, entries), np.int16)  # entries in doubt first, then repeats of the last one
        self.counts = np.empty(0, np.int64)

    def _learn(self, cells: np.ndarray) -> None:
        """Adds cells with the entries that none dominates across the cell."""
        low = cells[:, None, 1:] << self.shift
        high = low + (1 << self.shift) - 1
        entries = self.codebooks[cells[:, 0]]
        below, above = low - entries, entries - high
        least = (np.maximum(0, np.maximum(below, above)) ** 2).sum(axis=2)
        most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
        in_doubt = least <= most.min(axis=1, keepdims=True)
        counts = in_doubt.sum(axis=1)
        near = np.argsort(~in_doubt, axis=1, kind="stable")
        last = np.take_along_axis(near, counts[:, None] - 1, axis=1)
        near = np.where(np.arange(near.shape[1]) < counts[:, None], near, last)
        self.cells = np.concatenate([self.cells, cells])
        self.near = np.concatenate([self.near, near.astype(np.int16)])
        self.counts = np.concatenate([self.counts, counts])

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry and squared distance of every part; ``vectors`` is indexed by vector,
        part and position within the part."""
        n, parts, width = vectors.shape
        values = vectors.reshape(-1, width)
        part = np.tile(np.arange(parts), n)
        cells = np.column_stack([part, values >> self.shift])
        keys = reduce(lambda key, x: scrambled(key ^ x), cells.astype(np.uint64).T)
        distinct, first, which = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > REMEMBERED_CELLS:
            self._clear()
        new = [i for i, key in enumerate(distinct.tolist()) if key not in self.known]
        self.known.update(zip(distinct[new].tolist(), range(len(self.cells), len(self.cells) + len(new))))
        for at in range(0, len(new), SLICE_ROWS):
            self._learn(cells[first[new[at : at + SLICE_ROWS]]])
        cell = np.fromiter(map(self.known.__getitem__, distinct.tolist()), np.int64, len(distinct))[which]
        counts = self.counts[cell]
        clash = (self.cells[cell] != cells).any(axis=1)  # another cell with the same hash
        counts[clash] = self.codebooks.shape[1]
        codes, errors = np.empty(len(values), np.int64), np.empty(len(values), np.int64)
        # Parts with about as many entries in doubt are compared together.
        size = np.ceil(np.log2(counts)).astype(np.int64)
        for s in np.unique(size):
            rows = np.flatnonzero(size == s)
            near = self.near[cell[rows], : 1 << s].astype(np.int64)
            near[clash[rows]] = np.arange(self.codebooks.shape[1])[: 1 << s]
            offsets = self.codebooks[part[rows, None], near] - values[rows, None]
            distances = np.einsum("ijk,ijk->ij", offsets, offsets)
            best = distances.argmin(axis=1)[:, None]
            codes[rows] = np.take_along_axis(near, best, axis=1)[:, 0]
            errors[rows] = np.take_along_axis(distances, best, axis=1)[:, 0]
        return codes.reshape(n, parts), errors.reshape(n, parts)


def encodable(vector: Column) -> Column:
    """Whether a vector can get a code: it is not null and has only finite components
    (see :data:`LARGEST`)."""
    number = lambda x: x.isNotNull() & (F.abs(x) < LARGEST)  # false for NaN, which Spark puts above all numbers
    return F.coalesce(F.forall(vector, number), F.lit(False))


def _parts(column: pa.ListArray, parts: int, width: int) -> np.ndarray:
    if not (column.value_lengths().to_numpy() == parts * width).all():
        raise ValueError(f"vector codes: every vector must have {parts * width} components")
    values = np.asarray(column.flatten().to_numpy(zero_copy_only=False), np.float64)
    return np.floor(values * SCALE).astype(np.int64).reshape(-1, parts, width)


def train_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, id_col: str = "vec_id", vec_col: str = "embedding") -> np.ndarray:
    """Codebooks as integers by part, entry and position within the part.

    They start as the parts of the ``entries`` vectors with the smallest ids (null ids
    last, equal ids by vector). In every round each part goes to its nearest entry, and
    each entry becomes the floor of its parts' mean; an entry without parts stays. All
    encodable vectors count. They must have equal lengths that ``parts`` divides.
    Without any vector, the codebooks are empty."""
    if not 1 <= entries <= 256:
        raise ValueError("vector codes: a codebook has 1 to 256 entries")
    usable = vectors.select(F.col(id_col).alias("id"), F.col(vec_col).alias("vec")).filter(encodable(F.col("vec")))
    first = usable.orderBy(F.col("id").asc_nulls_last(), "vec").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 1), np.int64)
    width, rest = divmod(len(first[0]["vec"]), parts)
    if rest or not width:
        raise ValueError(f"vector codes: {len(first[0]['vec'])} components can't be cut into {parts} equal parts")
    books = _parts(pa.array([r["vec"] for r in first], pa.list_(pa.float64())), parts, width).transpose(1, 0, 2).copy()
    total = [f"sum(sums[{i}]) as s{i}" for i in range(width)]
    for _ in range(rounds):
        shared = usable.sparkSession.sparkContext.broadcast(books)

        def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            nearest = NearestEntries(shared.value)
            size = shared.value.shape[1]
            sums, counts = np.zeros((parts * size, width), np.int64), np.zeros(parts * size, np.int64)
            for batch in batches:
                for at in range(0, batch.num_rows, SLICE_ROWS):
                    here = _parts(batch.column("vec").slice(at, SLICE_ROWS), parts, width)
                    place = (nearest.assign(here)[0] + np.arange(parts) * size).ravel()
                    np.add.at(sums, place, here.reshape(-1, width))
                    counts += np.bincount(place, minlength=len(counts))
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), pa.array(counts[used]), pa.array(sums[used].tolist(), pa.list_(pa.int64()))], names=["place", "n", "sums"]
            )

        found = usable.select("vec").mapInArrow(gather, "place long, n long, sums array<long>")
        exact = found.select("place", F.col("n").cast("decimal(38,0)").alias("n"), F.col("sums").cast("array<decimal(38,0)>").alias("sums"))
        books = books.copy()
        for row in exact.groupBy("place").agg(F.sum("n").alias("n"), *map(F.expr, total)).collect():
            books[divmod(row["place"], books.shape[1])] = [int(row[f"s{i}"]) // int(row["n"]) for i in range(width)]
    return books


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, vec_col: str = "embedding", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``vectors`` (default: all) with ``code``, the index of
    each part's nearest entry as two hex digits, and ``error``, the squared distance
    between the vector and its code. Vectors that are null or hold a null or non-finite
    component have no row; repeated rows are each encoded. Input columns of these names
    are replaced."""
    names = [c for c in (vectors.columns if keep is None else keep) if c not in ("code", "error")]
    schema = T.StructType([vectors.schema[c] for c in names]).add("code", T.StringType()).add("error", T.LongType())
    parts, _, width = codebooks.shape
    shared, own = vectors.sparkSession.sparkContext.broadcast(codebooks), free_name("vec", names)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = NearestEntries(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                codes, errors = nearest.assign(_parts(part.column(own), parts, width))
                text = [row.tobytes().hex() for row in codes.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(names)], pa.array(text, pa.string()), pa.array(errors.sum(axis=1))], names=schema.names)

    usable = vectors.filter(encodable(F.col(vec_col)))
    return usable.select(*(usable[c] for c in names), usable[vec_col].alias(own)).mapInArrow(encode, schema)


def with_group_error(encoded: DataFrame, group: str = "label") -> DataFrame:
    """``encoded`` with ``<group>_error``, the summed error of all rows with an equal
    ``group``; nulls are one group. The sums are formed in the tasks first, and rows
    meet them by a salted key if there are too many groups to broadcast, so a group that
    holds most rows is no burden."""
    encoded = cut_lineage(encoded)
    sums = encoded.groupBy(group).agg(F.sum("error").alias(f"{group}_error"))
    salts = int(encoded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    small = broadcast_if_small(sums)
    if small is sums:
        sums = sums.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        encoded = encoded.withColumn("_salt", F.pmod(F.xxhash64("code"), F.lit(salts)).cast("int"))
    else:
        sums, encoded = small.withColumn("_salt", F.lit(0)), encoded.withColumn("_salt", F.lit(0))
    sums = sums.withColumnsRenamed({group: "_group", "_salt": "_salt_of"})
    joined = encoded.join(sums, encoded[group].eqNullSafe(sums["_group"]) & (encoded["_salt"] == sums["_salt_of"]))
    return joined.drop("_group", "_salt", "_salt_of")


def codebook_text(codebooks: np.ndarray) -> str:
    """All entries' components in order, separated by commas."""
    return ",".join(map(str, codebooks.ravel().tolist()))
