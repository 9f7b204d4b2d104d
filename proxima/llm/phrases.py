"""Collocations: phrases whose words occur together far more often than apart.

A phrase is counted where it starts. Every word position is a suffix of its text, cut
to the longest phrase wanted, and is sent to a task by its leading word, so that a task
holds all phrases that start with its words. There a three-way quicksort on one word
after the other sorts pointers to the suffixes: the pointers equal to the pivot in a
word form a partition whose size is the count of the phrase so far, and a partition
with fewer members than a phrase needs is abandoned unsorted. All waiting partitions are
split at once, as arrays.

Equal suffixes are merged before they are sent. Where a leading word has more suffixes
than a task should hold, the next word decides as well, and so on. Phrases of such words
alone then lie in several tasks; their partial counts are added up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..operators.sizing import broadcast_if_small
from ..session import cut_lineage
from .batches import SLICE_BYTES, scrambled, text_slices, utf8

#: Language of texts without one.
NO_LANGUAGE = "und"
#: Signs that end a piece of text, inside which phrases lie.
PIECE_ENDS = b".,;:!?\n\v\f\r"
#: Suffixes that a task sorts at a time, about.
ROUTE_SUFFIXES = 1_500_000
#: Stands between pieces. It is no UTF-8, so no text holds it.
_BREAK = b"\xff"
_TO_LINES = bytes.maketrans(PIECE_ENDS, b"\n" * len(PIECE_ENDS))


def piece_words(texts: list[bytes]) -> list[bytes]:
    """The words of all texts with A-Z in lower case, and a break after every piece."""
    joined = b"\n".join(texts).lower().translate(_TO_LINES)
    return joined.replace(b"\n", b" " + _BREAK + b" ").split() + [_BREAK]


def _by_language(part: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    texts = utf8(part.column("text"))
    languages = part.column("lang").fill_null(NO_LANGUAGE).to_pylist()
    for lang in sorted(set(languages)):
        yield lang, piece_words([t for t, x in zip(texts, languages) if x == lang])


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``word`` and ``n``, its number of occurrences in the texts of ``docs``
    (``lang``, ``text``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            for lang, words in _by_language(part):
                found = pa.array(words, pa.binary()).value_counts()
                word, n = found.field("values"), found.field("counts")
                real = pc.not_equal(word, _BREAK)
                word, n = word.filter(real).cast(pa.string()), n.filter(real)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), word, n], names=["lang", "word", "n"])

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, word string, n long")
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def suffixes(words: list[bytes], length: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct runs of up to ``length`` words of :func:`piece_words` that start at
    each word with another one after it, and how often each occurs. Returns the distinct
    words, the runs as indexes into them (-1: the piece has ended), and the counts."""
    coded = pa.array(words, pa.binary()).dictionary_encode()
    vocabulary, codes = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    codes[codes == vocabulary.index(_BREAK).as_py()] = -1
    columns = [codes]
    for step in range(1, length):
        following = np.append(codes[step:], [-1] * step)[: len(codes)]
        columns.append(np.where(columns[-1] < 0, -1, following))
    runs = np.column_stack(columns)
    runs = runs[(codes >= 0) & (columns[1] >= 0)]
    # Equal runs are found by their hash and told apart by comparing neighbours.
    keys = np.zeros(len(runs), np.uint64)
    for column in runs.T:
        keys = scrambled(keys ^ column.astype(np.uint64))
    order = np.argsort(keys)
    runs = runs[order]
    starts = np.flatnonzero(np.append(True, (runs[1:] != runs[:-1]).any(axis=1))[: len(runs)])
    return vocabulary, runs[starts], np.diff(np.append(starts, len(runs)))


def frequent_prefixes(keys: np.ndarray, weights: np.ndarray, least: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sorts the rows of ``keys`` by multikey three-way quicksort and yields, for every
    depth, prefixes of that many columns with their total weight, where it is at least
    ``least`` for that depth: the depth, a row number for each prefix, and the weights.
    A negative value ends a row's prefixes."""
    pointers = np.arange(len(keys))
    starts, depths = np.zeros(min(1, len(keys)), np.int64), np.zeros(min(1, len(keys)), np.int64)
    least_at = np.append(least, 0)
    while len(pointers):
        sizes = np.diff(np.append(starts, len(pointers)))
        partition = np.repeat(np.arange(len(starts)), sizes)
        values = keys[pointers, depths[partition]]
        pivots = values[starts + sizes // 2]
        pivot = pivots[partition]
        side = (values >= pivot).astype(np.int8) + (values > pivot)
        kept_pointers, kept_starts, kept_depths, n = [], [], [], 0
        for s in range(3):
            mine = np.flatnonzero(side == s)
            own = partition[mine]
            total = np.bincount(own, weights[pointers[mine]], len(starts)).astype(np.int64)
            alive = total >= least_at[depths]
            if s == 1:  # equal in this word: a prefix is found, and its next word comes
                alive &= pivots >= 0
                first = np.full(len(starts), -1)
                first[own[::-1]] = pointers[mine[::-1]]
                for depth in np.unique(depths[alive]):
                    found = np.flatnonzero(alive & (depths == depth))
                    yield int(depth) + 1, first[found], total[found]
                alive &= depths + 1 < keys.shape[1]
            alive &= total > 0
            mine = mine[alive[own]]
            sizes_here = np.bincount(partition[mine], minlength=len(starts))[alive]
            kept_pointers.append(pointers[mine])
            kept_starts.append(n + np.cumsum(sizes_here) - sizes_here)
            kept_depths.append(depths[alive] + (s == 1))
            n += len(mine)
        pointers, starts, depths = map(np.concatenate, (kept_pointers, kept_starts, kept_depths))


def frequent_phrases(docs: DataFrame, counts: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang``, ``phrase`` (its words joined by spaces), ``size`` (2 to ``longest``
    words) and ``n`` for all phrases that occur ``least`` times or more. ``counts`` are
    the :func:`word_counts` of ``docs``."""
    total = counts.agg(F.sum("n")).first()[0] or 0
    routes = total // ROUTE_SUFFIXES + 1
    # At most four words a route can be this frequent, so the list grows like the number of tasks.
    heavy = {(r.lang, r.word.encode()) for r in counts.filter(F.col("n") > ROUTE_SUFFIXES // 4).collect()}
    shared = docs.sparkSession.sparkContext.broadcast(heavy)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            for lang, words in _by_language(part):
                vocabulary, runs, n = suffixes(words, longest)
                if not len(n):
                    continue
                names = vocabulary.to_pylist()
                hashes = np.fromiter(map(xxh64_intdigest, names), np.uint64, len(names))
                frequent = np.fromiter(((lang, x) in shared.value for x in names), bool, len(names))
                key, leading, level = np.uint64(xxh64_intdigest(lang)), np.ones(len(runs), bool), np.zeros(len(runs), np.int64)
                for column in runs.T:
                    key = np.where(leading, scrambled(key ^ hashes[column] ^ (column < 0)), key)
                    leading &= frequent[column] & (column >= 0)
                    level += leading
                to = (key % np.uint64(routes)).astype(np.int64) + routes * level
                order = np.lexsort((*runs.T[::-1], to))
                for mine in np.split(order, np.flatnonzero(np.diff(to[order])) + 1):
                    used, codes = np.unique(runs[mine], return_inverse=True)
                    ended = int(used[0] < 0)
                    codes = codes.reshape(len(mine), longest).T.astype(np.int32) - ended
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([int(to[mine[0]])]),
                            pa.array([lang], pa.string()),
                            pa.array([b" ".join(names[i] for i in used[ended:])], pa.binary()),
                            pa.array([codes.tobytes()], pa.binary()),
                            pa.array([n[mine].astype(np.int32).tobytes()], pa.binary()),
                        ],
                        names=["route", "lang", "words", "codes", "n"],
                    )

    def sort(table: pa.Table) -> pa.Table:
        level = table.column("route")[0].as_py() // routes
        languages = table.column("lang").combine_chunks().dictionary_encode()
        blocks = [x.split(b" ") for x in table.column("words").to_pylist()]
        coded = pa.array([w for words in blocks for w in words], pa.binary()).dictionary_encode()
        own, at, parts = coded.indices.to_numpy(), 0, []
        for lang, words, codes in zip(languages.indices.to_pylist(), blocks, table.column("codes").to_pylist()):
            runs = np.frombuffer(codes, np.int32).reshape(longest, -1)
            runs = np.where(runs < 0, -1, own[at : at + len(words)][runs])
            parts.append(np.vstack([np.full(runs.shape[1], lang, np.int32), runs]).T)
            at += len(words)
        keys = np.concatenate(parts)
        weights = np.frombuffer(b"".join(table.column("n").to_pylist()), np.int32)
        names, out = coded.dictionary, []
        # Phrases of very frequent words alone lie in several routes, but for the longest ones.
        enough = [1] + [1 if size <= level and size < longest else least for size in range(1, longest + 1)]
        for depth, rows, n in frequent_prefixes(keys, weights, enough):
            if depth > 2:
                words = [names.take(pa.array(keys[rows, i])) for i in range(1, depth)]
                phrase = pc.binary_join_element_wise(*words, b" ").cast(pa.string())
                lang = languages.dictionary.take(pa.array(keys[rows, 0]))
                out.append(pa.table([lang, phrase, np.full(len(n), depth - 1, np.int32), n], schema=nothing))
        return pa.concat_tables(out) if out else nothing.empty_table()

    nothing = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int32()), ("n", pa.int64())])
    routed = docs.select("lang", "text").mapInArrow(route, "route long, lang string, words binary, codes binary, n binary")
    found = routed.groupBy("route").applyInArrow(sort, "lang string, phrase string, size int, n long")
    return found.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _words_between(phrase: Column, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, size), " ")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of every language by how much their parts belong together.

    ``docs`` has ``lang`` (null counts as :data:`NO_LANGUAGE`) and ``text`` (null counts
    as empty). Candidates are phrases of 2 to ``longest`` words inside one piece of a text
    that occur ``least`` times or more. Cut in two after some word, a phrase that occurs
    ``a`` times scores ``1000000 * a * a / (l * r)``, rounded down, where ``l`` and ``r``
    count its parts; the cut with the lowest score counts, the first of equal ones. A
    phrase goes if a longer candidate holds it and occurs ``covered`` percent as often.

    Returns ``lang, rank, phrase, a, l, r, n, score``; ``n`` counts all words of the
    language. Equal scores rank by ``a``, then by the phrase's bytes. Repeated rows count
    as often as they occur. Scores are exact decimals."""
    if longest < 2:
        raise ValueError("a phrase has two words at least")
    counts = cut_lineage(word_counts(docs))
    phrases = cut_lineage(frequent_phrases(docs, counts, longest, least))
    single = counts.filter(F.col("n") >= least).select("lang", F.col("word").alias("phrase"), "n")
    parts = broadcast_if_small(single.union(phrases.select("lang", "phrase", "n")))
    left = parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))

    size, k = F.col("size"), F.col("k")
    longer = phrases.filter(size > 2).withColumn("inner", F.explode(F.expr("sequence(2, size - 1)")))
    longer = longer.withColumn("start", F.explode(F.expr("sequence(1, size - inner + 1)")))
    holders = longer.groupBy("lang", _words_between(F.col("phrase"), F.col("start"), F.col("inner")).alias("phrase")).agg(F.max("n").alias("holder"))
    kept = phrases.join(holders, ["lang", "phrase"], "left").filter(F.coalesce(F.col("holder") * 100 < F.col("n") * covered, F.lit(True)))

    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.withColumns({"first": _words_between(F.col("phrase"), F.lit(1), k), "rest": _words_between(F.col("phrase"), k + 1, size - k)})
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    cuts = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumns({"over": wide("n") * wide("n") * 1_000_000, "under": wide("l") * wide("r")})
    scored = cuts.groupBy("lang", "phrase", F.col("n").alias("a")).agg(F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("cut"))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(16)).alias("salt"))

    # A language's phrases are cut to the best of each salt before they meet in one task.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*order))).filter(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
    words = broadcast_if_small(counts.groupBy("lang").agg(F.sum("n").alias("n")))
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
