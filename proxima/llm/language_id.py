"""Language identification from character n-grams.

A text is the relative frequency of its hashed two- and three-letter strings,
weighted by how few documents hold them (TF-IDF). A sparse multinomial logistic
regression, trained by follow-the-regularised-leader steps with an elastic-net
penalty, turns that into one value per language, and a temperature fitted on
examples kept apart from the training turns the values into honest probabilities.

Document frequencies are counted over all labelled documents; only the regression
is fitted on a bounded sample of them, drawn evenly over the languages.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batches import free_name, scrambled, strings, text_slices

#: Hashed features: two to the power of this.
FEATURE_BITS = 15
#: Examples that the regression is fitted on, over all languages.
SAMPLE_DOCUMENTS = 3_000
#: Brings the values of a typical text to about one.
SCALE = 10.0
#: Training passes and step size, and the two penalties.
EPOCHS, STEP, SPARSENESS, SHRINKAGE = 3, 0.5, 0.002, 0.01
#: One example in this many fits the temperature instead of the weights.
CALIBRATION_SHARE = 5
#: The answer for a text without a letter.
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features of all strings of two and three letters in ``texts`` (one row
    each), where each text starts in them, and how many letters it has. Anything
    but a letter counts as a space; a space stands before and after each text."""
    padded = [f"  {x.lower()} " for x in texts]
    starts = np.cumsum([0, *map(len, padded)])
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    letters = _letters()[codes]
    codes = np.where(letters, codes, 32).astype(np.uint64)
    two = codes[:-1] << np.uint64(21) | codes[1:]
    three = codes[:-2] << np.uint64(42) | two[1:]
    shift = np.uint64(64 - FEATURE_BITS)
    found = np.zeros((2, len(codes)), np.int64)
    found[0, : len(two)] = scrambled(two * np.uint64(0xC2B2AE3D27D4EB4F)) >> shift
    found[1, : len(three)] = scrambled(three * np.uint64(0x9FB21C651E98DF25)) >> shift
    total = np.concatenate([[0], np.cumsum(letters)])
    return found, starts, total[starts[1:]] - total[starts[:-1]]


def _of_text(features: np.ndarray, starts: np.ndarray, i: int) -> np.ndarray:
    """The features of text ``i``, without strings that reach into the next text."""
    return features[:, starts[i] : starts[i + 1] - 2].ravel()


class LanguageModel:
    """Weights by feature and language, biases and the temperature."""

    def __init__(self, languages: list[str], weights: np.ndarray, bias: np.ndarray, temperature: float = 1.0):
        self.languages, self.weights, self.bias, self.temperature = languages, weights, bias, temperature

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability."""
        features, starts, letters = ngram_features(texts)
        best, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for i in np.flatnonzero(letters) if self.languages else ():
            own = np.bincount(_of_text(features, starts, i), minlength=len(self.weights))
            values = (own @ self.weights) * (SCALE / own.sum()) + self.bias
            chances = _softmax(values / self.temperature)
            best[i], score[i] = self.languages[int(chances.argmax())], chances.max()
        return best, score


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(examples: list[tuple[str, np.ndarray, np.ndarray]], idf: np.ndarray) -> LanguageModel:
    """Fits weights and temperature on ``examples``: language, features and their
    relative frequencies. The order of the examples doesn't matter."""
    examples = sorted(examples, key=lambda e: (e[2].size, e[1].tobytes()))
    np.random.default_rng(0).shuffle(examples)
    languages = sorted({e[0] for e in examples})
    kept_apart = examples[::CALIBRATION_SHARE] if len(examples) >= 10 * CALIBRATION_SHARE else []
    training = [e for i, e in enumerate(examples) if not kept_apart or i % CALIBRATION_SHARE]
    n = len(idf)
    pull, squares = np.zeros((n + 1, len(languages))), np.zeros((n + 1, len(languages)))

    def weights(at) -> np.ndarray:
        z = pull[at]
        return -np.sign(z) * np.maximum(np.abs(z) - SPARSENESS, 0) / ((1 + np.sqrt(squares[at])) / STEP + SHRINKAGE)

    def row(example) -> tuple[np.ndarray, np.ndarray]:
        _, features, share = example
        return np.append(features, n), np.append(share * idf[features] * SCALE, 1.0)  # the last one is the bias

    for _ in range(EPOCHS):
        for example in training:
            at, x = row(example)
            w = weights(at)
            slope = _softmax(x @ w)
            slope[languages.index(example[0])] -= 1
            step = x[:, None] * slope
            new = squares[at] + step**2
            pull[at] += step - (np.sqrt(new) - np.sqrt(squares[at])) / STEP * w
            squares[at] = new
    found = weights(slice(None))
    temperature = 1.0
    if kept_apart:
        values = np.array([x @ found[at] for at, x in map(row, kept_apart)])
        truth = np.array([languages.index(e[0]) for e in kept_apart])
        loss = lambda t: -np.log(_softmax(values / t)[np.arange(len(truth)), truth] + 1e-12).mean()
        temperature = float(min(np.geomspace(0.05, 20, 121), key=loss))
    return LanguageModel(languages, (found[:-1] * idf[:, None]).astype(np.float32), found[-1], temperature)


def document_frequencies(docs: DataFrame, text: str = "text") -> tuple[int, np.ndarray]:
    """The number of documents and, by feature, of those that hold it. Each task
    sums its own documents, so at most one row per feature and task is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << FEATURE_BITS) + 1, np.int64)
        for part in text_slices(batches, "_text", 2 << 20):
            features, starts, _ = ngram_features(strings(part.column("_text")))
            for i in range(part.num_rows):
                total[:-1] += np.bincount(_of_text(features, starts, i), minlength=1 << FEATURE_BITS) > 0
            total[-1] += part.num_rows
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["feature", "n"])

    rows = docs.select(docs[text].alias("_text")).mapInArrow(count, "feature long, n long")
    found = np.zeros((1 << FEATURE_BITS) + 1, np.int64)
    for r in rows.groupBy("feature").agg(F.sum("n").alias("n")).collect():
        found[r.feature] = r.n
    return int(found[-1]), found[:-1]


def train(docs: DataFrame, lang: str = "lang", text: str = "text") -> LanguageModel:
    """A model learnt from the texts and languages of ``docs``. Rows without either
    are ignored; without any row left, the model answers :data:`UNKNOWN`."""
    labelled = docs.select(docs[lang].alias("lang"), docs[text].alias("_text")).dropna()
    n, frequency = document_frequencies(labelled, "_text")
    idf = np.log((1 + n) / (1 + frequency)) + 1
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((1, 0)), np.zeros(0))
    share = F.create_map(*(F.lit(x) for k, v in sizes.items() for x in (k, SAMPLE_DOCUMENTS / len(sizes) / v)))
    key = F.xxhash64("_text")
    drawn = labelled.filter(F.pmod(key, F.lit(1 << 40)) < share[F.col("lang")] * (1 << 40))
    # Copies are all drawn or none; one is enough. The limit holds whatever the texts hash to.
    drawn = drawn.withColumn("_key", key).dropDuplicates(["lang", "_key"]).orderBy("_key").limit(2 * SAMPLE_DOCUMENTS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "_text", 2 << 20):
            features, starts, _ = ngram_features(strings(part.column("_text")))
            rows = [np.unique(_of_text(features, starts, i), return_counts=True) for i in range(part.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("lang"),
                    pa.array([f.astype(np.int32).tobytes() for f, _ in rows], pa.binary()),
                    pa.array([(c / max(1, c.sum())).astype(np.float32).tobytes() for _, c in rows], pa.binary()),
                ],
                names=["lang", "features", "shares"],
            )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for batch in batches for r in batch.to_pylist()]
        examples = [(r["lang"], np.frombuffer(r["features"], np.int32), np.frombuffer(r["shares"], np.float32)) for r in rows]
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(examples, idf))])], names=["model"])

    sample = drawn.select("lang", "_text").mapInArrow(measure, "lang string, features binary, shares binary")
    return pickle.loads(sample.repartition(1).mapInArrow(learn, "model binary").first()["model"])


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (default: all) with ``lang_pred`` and its
    probability ``score``, from the whole text alone. A text that is null or has no
    letter gets :data:`UNKNOWN` and 0. Input columns of these names are replaced."""
    names = [c for c in (docs.columns if keep is None else keep) if c not in ("lang_pred", "score")]
    schema = T.StructType([docs.schema[c] for c in names]).add("lang_pred", T.StringType()).add("score", T.DoubleType())
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, own_text, 2 << 20):
            best, score = shared.value.predict(strings(part.column(own_text)))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(i) for i in range(len(names))), pa.array(best), pa.array(score)], names=schema.names
            )

    own_text = free_name("text", names)
    return docs.select(*(docs[c] for c in names), docs[text].alias(own_text)).mapInArrow(predict, schema)
