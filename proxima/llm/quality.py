"""Quality rules with thresholds that the corpus itself sets.

Shares such as symbols per character or repeated words differ between languages
and sources, so no fixed cutoff fits all. Each group's distribution is summarised
by quantile sketches over its distinct texts, which are built per partition and
merged; the thresholds are fences above the median, measured by the lower half of
the distribution, so that junk in the upper half can't lift them out of reach. The
fewer texts a group has, the more the thresholds of its language count, and for small
languages those of the corpus. Documents are then judged against their group's
thresholds in one join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.sizing import broadcast_if_small
from .batches import (
    WordHashes,
    covered_words,
    free_name,
    split_words,
    strings,
    sums_by_text,
    text_slices,
    utf8,
    whole_windows,
    window_hashes,
)

#: Characters that prose rarely holds.
SYMBOLS = "#*$%&|<>"
#: Words in the windows that repetition is measured by.
REPEAT_WINDOW = 5
#: The thresholds of the language count as much as this many texts of the group itself,
#: and those of the corpus as much as this many texts of the language.
BORROWED_TEXTS = 50
#: A fence lies this many times the distance of the lower quartile above the median (in
#: an even distribution, three interquartile ranges above the upper quartile) ...
FENCE_RANGES = 7.0
#: ... and at least this far, so that a group of equal values doesn't reject a stray sign.
#: For repeated words it is half of what :func:`base_failed` allows any text, so groups
#: with little repetition are judged more strictly.
LEAST_DISTANCE = {"symbol_share": 0.05, "repeat_share": 0.1, "dup_line_share": 0.3, "word_length": 3.0}
#: Memory a quantile sketch may take: its relative rank error is one in this number.
SKETCH_ACCURACY = 1000

METRICS = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")]
)


def text_metrics(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (default: all) with ``text_key``, a hash of
    the text, and a column ``metrics`` that counts, over the whole text: words (separated by ASCII white space), their
    characters, :data:`SYMBOLS`, lines with a word, those equal to an earlier line,
    and words in five-word windows that the text holds twice or more. A null text
    counts as the empty one, with zeros. Input columns of the new names are replaced."""
    names = [c for c in (docs.columns if keep is None else keep) if c not in ("text_key", "metrics")]
    schema = T.StructType([docs.schema[c] for c in names]).add("text_key", T.LongType()).add("metrics", METRICS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in text_slices(batches, own_text, 4 << 20):
            column = part.column(own_text)
            words, starts = split_words(utf8(column), hashes)
            repeated = sums_by_text(_repeated_words(words, starts), starts)
            chars, symbols, lines, dup_lines = [], [], [], []
            for x in strings(column):
                chars.append(len(x) - sum(map(x.count, " \t\n\v\f\r")))
                symbols.append(sum(map(x.count, SYMBOLS)))
                with_word = [line for line in x.split("\n") if line.strip(" \t\v\f\r")]
                lines.append(len(with_word))
                dup_lines.append(len(with_word) - len(set(with_word)))
            counts = [np.diff(starts), chars, symbols, lines, dup_lines, repeated]
            metrics = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in counts], METRICS.names)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(i) for i in range(len(names) + 1)), metrics], names=schema.names
            )

    own_text = free_name("text", names)
    key = F.xxhash64(F.coalesce(docs[text], F.lit(""))).alias("text_key")
    return docs.select(*(docs[c] for c in names), key, docs[text].alias(own_text)).mapInArrow(measure, schema)


def _repeated_words(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which words lie in a window whose word sequence its text holds twice or more."""
    windows = window_hashes(words, REPEAT_WINDOW)
    text_of = np.repeat(np.arange(1, len(starts), dtype=np.uint64), np.diff(starts))[: len(windows)]
    at = np.flatnonzero(whole_windows(starts, REPEAT_WINDOW, len(windows)))
    own = windows[at] ^ text_of[at] * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(own)
    same = own[order][1:] == own[order][:-1]
    found = np.zeros(len(windows), bool)
    found[at[order[1:][same]]] = True
    found[at[order[:-1][same]]] = True
    return covered_words(found, REPEAT_WINDOW, len(words))


def _shares(metrics: Column) -> dict[str, Column]:
    ratio = lambda a, b: F.coalesce(F.try_divide(metrics[a], metrics[b]), F.lit(0.0))
    return {
        "symbol_share": ratio("n_symbols", "word_chars"),
        "repeat_share": ratio("n_repeat_words", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "word_length": ratio("word_chars", "n_words"),
    }


def quality_thresholds(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per language and source of ``measured`` (see :func:`text_metrics`)
    with the highest value of each share that is still accepted.

    Quantile sketches of all texts of a group, built per partition and merged. Texts
    with the same ``text_key`` count once, however often the group holds them;
    without that column each row counts. A group's thresholds are blended with those
    of its language, and these with the corpus's, by the number of texts, so that a
    few texts more or less hardly move them (see :data:`BORROWED_TEXTS`). Nulls in
    either column form a group. The table has as many rows as there are groups."""
    shares = _shares(F.col("metrics"))
    sketches = [F.percentile_approx(name, [0.25, 0.5], SKETCH_ACCURACY).alias(name) for name in shares]
    fences = [
        (F.col(n)[1] + F.greatest(F.lit(FENCE_RANGES) * (F.col(n)[1] - F.col(n)[0]), F.lit(LEAST_DISTANCE[n]))).alias(n)
        for n in shares
    ]
    limits = F.struct(*fences).alias("limits")
    own_part = lambda n: F.col(n) / (F.col(n) + BORROWED_TEXTS)
    blend = lambda n, own, wider: F.struct(
        *((own_part(n) * F.col(own)[x] + (1 - own_part(n)) * F.col(wider)[x]).alias(x) for x in shares)
    )
    values = [share.alias(name) for name, share in shares.items()]
    keys = ["text_key"] if "text_key" in measured.columns else []
    once = lambda rows: rows.distinct() if keys else rows
    in_group = once(measured.select(F.col(lang).alias("lang"), F.col(source).alias("source"), *keys, *values))
    in_lang = once(in_group.drop("source"))
    by_group = in_group.groupBy("lang", "source").agg(F.count("*").alias("n"), *sketches)
    by_group = by_group.select("lang", "source", "n", limits.alias("own"))
    by_lang = in_lang.groupBy(F.col("lang").alias("l")).agg(F.count("*").alias("n"), *sketches)
    by_lang = by_lang.select("l", F.col("n").alias("n_lang"), limits.alias("shared"))
    overall = once(in_lang.drop("lang")).agg(*sketches).select(limits.alias("overall"))
    return (
        by_group.join(broadcast_if_small(by_lang), F.col("lang").eqNullSafe(F.col("l")), "left")
        .crossJoin(F.broadcast(overall))  # one row
        .withColumn("shared", blend("n_lang", "shared", "overall"))
        .select("lang", "source", blend("n", "own", "shared").alias("limits"))
    )


def judge(
    measured: DataFrame, thresholds: DataFrame, lang: str = "lang", source: str = "source"
) -> DataFrame:
    """``measured`` with ``within_limits``: no share lies above its group's
    threshold. The thresholds are broadcast when they are few; else the join
    shuffles the measured rows, and adaptive execution splits hot groups."""
    limits = thresholds.select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.col("limits").alias("_limits")
    )
    within = F.lit(True)
    for name, share in _shares(F.col("metrics")).items():
        within = within & (share <= F.col("_limits")[name])
    matches = F.col(lang).eqNullSafe(F.col("_lang")) & F.col(source).eqNullSafe(F.col("_source"))
    return (
        measured.join(broadcast_if_small(limits), matches, "left")
        .withColumn("within_limits", F.coalesce(within, F.lit(True)))
        .drop("_lang", "_source", "_limits")
    )


def base_failed(metrics: Column) -> Column:
    """Whether a text is too short to judge or repeats itself: under ten words, or
    over a fifth of its words in repeated windows."""
    return (metrics["n_words"] < 10) | (100 * metrics["n_repeat_words"] > 20 * metrics["n_words"])
