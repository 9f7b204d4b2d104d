"""How probable texts are under a maximum-entropy language model learnt from the corpus.

A word is predicted in two steps: its class from the words before it, then the word
among those of its class. Both are softmaxes whose weights belong to features of the
history: the previous word, the two previous words, and the word before the previous
one. Features are hashed to rows of two weight tables of fixed size. Frequent words have
classes of their own; all others share one, inside which they are told apart by their
counts, with room for one unseen word. The probabilities of all words so add up to one.

The weights start at zero, where the model equals the counts. Every task makes gradient
updates with its share of the training texts, and the tasks' tables are averaged, each
row by how often it was updated.

Counts cover all training texts, however many different words they hold: frequent words
are counted in the task that scores a text, rare ones by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from copy import copy
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut_lineage
from .batches import free_name, scrambled, text_slices, utf8

#: Stands for the end of a text among the words. Words are never empty.
END = b""
#: Classes, the last one for words without a class of their own, and words in each other class.
CLASSES, CLASS_WORDS = 32, 32
#: Most frequent words that tasks know by heart; the others are joined.
KNOWN_WORDS = 100_000
#: Rows of the weight tables for classes and for words within a class, as powers of two up to 16.
CLASS_ROWS, WORD_ROWS = 14, 16
#: Tokens per gradient update, and the first step's size.
BATCH_TOKENS, STEP = 2048, 0.5
#: Table rows that are averaged together.
BLOCK_ROWS = 1024
#: Text bytes prepared at a time.
_SLICE_BYTES = 2 << 20


def text_tokens(text: bytes) -> list[bytes]:
    """The words of a text, with A-Z in lower case, and its end."""
    return [*text.lower().split(), END]


def token_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its number of occurrences in the column ``text`` of ``docs``.
    The end of a text counts as the empty word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = [w for text in utf8(part.column("text")) for w in text_tokens(text)]
            found = pa.array(words, pa.binary()).value_counts()
            yield pa.RecordBatch.from_arrays([found.field("values").cast(pa.string()), found.field("counts")], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= np.ascontiguousarray(logits.T).max(axis=0)[:, None]  # faster than along short rows
    np.exp(logits, out=logits)
    logits /= (logits @ np.ones(logits.shape[1], logits.dtype))[:, None]
    return logits


class Weights:
    """A table of weights, one row per hashed feature."""

    def __init__(self, table: np.ndarray):
        self.table = table
        self.squares = self.updates = None

    def logits(self, rows: np.ndarray) -> np.ndarray:
        total = self.table.take(rows[:, 0], axis=0)
        for column in rows.T[1:]:
            total += self.table.take(column, axis=0)
        return total

    def descend(self, rows: np.ndarray, gradient: np.ndarray) -> None:
        """A gradient step. Rows that were often updated take smaller steps."""
        if self.squares is None:
            self.squares, self.updates = np.full(len(self.table), 1e-3, np.float32), np.zeros(len(self.table), np.int64)
        flat = rows.ravel()
        order = np.argsort(flat.astype(np.uint16), kind="stable")  # 16-bit numbers are sorted by digits
        sorted_rows = flat[order]
        starts = np.flatnonzero(np.append(True, sorted_rows[1:] != sorted_rows[:-1]))
        changed = sorted_rows[starts]
        total = np.add.reduceat(gradient.take(order // rows.shape[1], axis=0), starts, axis=0)
        self.squares[changed] += np.einsum("ij,ij->i", total, total)
        total *= (-STEP / np.sqrt(self.squares[changed]))[:, None]
        self.table[changed] += total
        self.updates[changed] += np.diff(np.append(starts, len(sorted_rows)))


class TextModel:
    """``words`` are the most frequent ones and ``counts`` their numbers, both in falling
    order; ``n_tokens`` and ``n_words`` count all tokens and different words learnt."""

    def __init__(self, words: list[bytes], counts: list[int], n_tokens: int, n_words: int):
        self.ranks = {w: i for i, w in enumerate(words)}
        self.counts = np.array(counts, np.int64)
        self.n_tokens, self.n_words = n_tokens, n_words
        own = (CLASSES - 1) * CLASS_WORDS
        self.classed = min(own, len(words))
        grid = np.zeros(own, np.int64)
        grid[: self.classed] = self.counts[: self.classed]
        grid = grid.reshape(CLASSES - 1, CLASS_WORDS)
        #: Counts of the words without a class, with one more for each and for an unseen word.
        self.shared = n_tokens - int(grid.sum()) + n_words - self.classed + 1
        with np.errstate(divide="ignore"):
            self.class_bias = np.log(np.append(grid.sum(axis=1), self.shared)).astype(np.float32)
            self.word_bias = np.log(grid).astype(np.float32)
        self.classes = Weights(np.zeros((1 << CLASS_ROWS, CLASSES), np.float32))
        self.words = Weights(np.zeros((1 << WORD_ROWS, CLASS_WORDS), np.float32))

    def number(self, texts: list[list[bytes]]) -> np.ndarray:
        """The words' ranks. Words without one have higher numbers, by a hash, so each still
        tells what follows it. ``len(counts) + 1`` stands twice before every text."""
        start, ranks, numbers = len(self.counts) + 1, self.ranks, []
        for words in texts:
            numbers += (start, start)
            numbers += [ranks[w] if w in ranks else start + 1 + crc32(w) for w in words]
        return np.array(numbers, np.int64)

    def log_probabilities(self, numbers: np.ndarray, at: np.ndarray, learn: bool = False) -> np.ndarray:
        """The natural logarithm of the probability of each token at ``at``, given those
        before it. Of a word without a class it is that of their shared class. With
        ``learn``, the weights are then moved towards these tokens."""
        before, second = numbers[at - 1].astype(np.uint64), numbers[at - 2].astype(np.uint64)
        kind = lambda x, i: scrambled(x + np.uint64(i << 40))
        features = np.column_stack([kind(before, 1), kind(second, 2), kind(kind(second, 3) + before, 4)])
        word, each = numbers[at], np.arange(len(at))
        classed = np.flatnonzero(word < self.classed)
        group = np.full(len(at), CLASSES - 1)
        group[classed], member = np.divmod(word[classed], CLASS_WORDS)

        rows = (features >> np.uint64(64 - CLASS_ROWS)).astype(np.int64)
        chances = _softmax(self.class_bias + self.classes.logits(rows))
        found = np.log(np.maximum(chances[each, group], 1e-30), dtype=np.float64)
        if learn:
            chances[each, group] -= 1
            self.classes.descend(rows, chances)
        if len(classed):
            own = scrambled(features[classed] ^ group[classed, None].astype(np.uint64))
            rows, each = (own >> np.uint64(64 - WORD_ROWS)).astype(np.int64), each[: len(classed)]
            chances = _softmax(self.word_bias[group[classed]] + self.words.logits(rows))
            found[classed] += np.log(np.maximum(chances[each, member], 1e-30), dtype=np.float64)
            if learn:
                chances[each, member] -= 1
                self.words.descend(rows, chances)
        return found

    def read(self, texts: list[list[bytes]], learn: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """All texts' tokens by rank, ``len(counts)`` for words without one, and their log
        probabilities."""
        numbers = self.number(texts)
        at = np.flatnonzero(numbers != len(self.counts) + 1)
        parts = [self.log_probabilities(numbers, at[i : i + BATCH_TOKENS], learn) for i in range(0, len(at), BATCH_TOKENS)]
        return np.minimum(numbers[at], len(self.counts)), np.concatenate(parts or [np.empty(0)])


def _most_frequent(counts: DataFrame) -> list:
    """Up to :data:`KNOWN_WORDS` words with the highest counts, in falling order. They are
    found by a limit on the count, which comes from how many words lie in each range of
    counts, so only words that are wanted reach the driver."""
    level = F.floor(F.log2("n") * 16)
    limit, n = None, 0
    for row in counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect():
        n += row.words
        if n > KNOWN_WORDS:
            break
        limit = row.level
    found = counts.filter(level >= limit).collect() if limit is not None else []
    return sorted(found, key=lambda r: (-r.n, r.word))


def train(docs: DataFrame, counts: DataFrame, rounds: int = 1) -> TextModel:
    """A model of the column ``text`` of ``docs``, whose :func:`token_counts` are
    ``counts``. In every round each task learns from all its texts, starting from the
    last round's average. Without any text, the model gives every text probability one."""
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    known = _most_frequent(counts)
    model = TextModel([r.word.encode() for r in known], [r.n for r in known], n_tokens, n_words)
    for _ in range(rounds if n_tokens else 0):
        shared = docs.sparkSession.sparkContext.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            mine = copy(shared.value)  # other tasks of this process start from the same weights
            tables = [Weights(x.table.copy()) for x in (mine.classes, mine.words)]
            mine.classes, mine.words = tables
            for part in text_slices(batches, max_bytes=_SLICE_BYTES):
                mine.read([text_tokens(x) for x in utf8(part.column("text"))], learn=True)
            for name, weights in enumerate(tables):
                for start in range(0, len(weights.table) if weights.updates is not None else 0, BLOCK_ROWS):
                    rows = slice(start, start + BLOCK_ROWS)
                    packed = weights.table[rows].astype(np.float16).tobytes(), weights.updates[rows].tobytes()
                    yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (name, start, *packed)], names=["name", "start", "weights", "updates"])

        def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total: dict[tuple[int, int], list[np.ndarray]] = {}
            for batch in batches:
                for row in batch.to_pylist():
                    updates = np.frombuffer(row["updates"], np.int64)
                    weights = np.frombuffer(row["weights"], np.float16).reshape(len(updates), -1).astype(np.float64)
                    sums = total.setdefault((row["name"], row["start"]), [np.zeros(weights.shape), np.zeros(len(updates), np.int64)])
                    sums[0] += weights * updates[:, None]
                    sums[1] += updates
            for (name, start), (weights, updates) in total.items():
                mean = (weights / np.maximum(updates, 1)[:, None]).astype(np.float32)
                packed = mean.tobytes(), (updates > 0).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (name, start, *packed)], names=["name", "start", "weights", "updates"])

        schema = "name long, start long, weights binary, updates binary"
        learnt = docs.select("text").mapInArrow(learn, schema).repartition("name", "start").mapInArrow(average, schema)
        model = TextModel([r.word.encode() for r in known], [r.n for r in known], n_tokens, n_words)
        for name, old in enumerate((shared.value.classes, shared.value.words)):
            (model.classes, model.words)[name].table[:] = old.table
        for row in learnt.collect():
            changed = np.frombuffer(row["updates"], bool)
            table = (model.classes, model.words)[row["name"]].table[row["start"] : row["start"] + BLOCK_ROWS]
            table[changed] = np.frombuffer(row["weights"], np.float32).reshape(len(changed), -1)[changed]
    return model


def score_texts(docs: DataFrame, model: TextModel, counts: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (default: all) with, for the whole text,
    ``n_tokens`` (its words and its end), ``n_known`` (tokens that the model has learnt
    from), ``base_score`` and ``score``: the decimal logarithm of the text's probability
    by smoothed word counts alone and by the model. ``counts`` are those that the model
    was trained with. A null text counts as the empty one; repeated rows are each scored.
    Input columns of these names are replaced."""
    added = {"n_tokens": T.LongType(), "n_known": T.LongType(), "base_score": T.DoubleType(), "score": T.DoubleType()}
    names = [c for c in (docs.columns if keep is None else keep) if c not in added]
    own, rare, row_key = (free_name(x, [*names, *added]) for x in ("text", "rare", "row_key"))
    schema = T.StructType([docs.schema[c] for c in names])
    for name, kind in added.items():
        schema = schema.add(name, kind)
    schema = schema.add(rare, T.MapType(T.StringType(), T.LongType()))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine = shared.value
        logs = np.log10(np.append(mine.counts, 0) + 1.0)
        unit, other = np.log10(mine.n_tokens + mine.n_words + 1.0), np.log10(float(mine.shared))
        for part in text_slices(batches, own, _SLICE_BYTES):
            texts = [text_tokens(x) for x in utf8(part.column(own))]
            numbers, natural = mine.read(texts)
            sizes = np.array([len(x) for x in texts])
            sums = lambda values: np.add.reduceat(values, np.cumsum(sizes) - sizes)
            by_model = natural / np.log(10) + np.where(numbers < mine.classed, 0.0, logs[numbers] - other)
            unknown = [Counter(w.decode() for w in words if w not in mine.ranks) for words in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    *part.columns[: len(names)],
                    pa.array(sizes),
                    pa.array(sums((numbers < len(mine.counts)).astype(np.int64))),
                    pa.array(sums(logs[numbers] - unit)),
                    pa.array(sums(by_model)),
                    pa.array([list(x.items()) for x in unknown], pa.map_(pa.string(), pa.int64())),
                ],
                names=schema.names,
            )

    scored = docs.select(*(docs[c] for c in names), docs[text].alias(own)).mapInArrow(score, schema)
    scored = cut_lineage(scored.withColumn(row_key, F.monotonically_increasing_id()))
    # Rare words that were learnt: the same term for both scores. Unseen ones add nothing.
    words = scored.select(F.col(row_key).alias("at"), F.explode(rare).alias("word", "times")).join(counts, "word")
    more = words.groupBy("at").agg(F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("log"))
    joined = scored.join(more, scored[row_key] == more["at"], "left")
    known, log = F.coalesce(more["known"], F.lit(0)), F.coalesce(more["log"], F.lit(0.0))
    plus = {"n_known": known, "base_score": log, "score": log}
    return joined.select(*(scored[c] for c in names), *((scored[c] + plus[c] if c in plus else scored[c]).alias(c) for c in added))
