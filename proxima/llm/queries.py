"""Jobs over the tables of a folder, one per operator: each applies its operator to
a whole table and returns one row per document or page. Long results (texts, ids,
spans) are returned as digests, so that runs can be compared cheaply."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from . import (
    bpe,
    decontaminate,
    html_text,
    language_id,
    phrases,
    quality,
    secret_scan,
    simhash,
    substrings,
    text_scores,
    token_counts,
    vector_codes,
)

#: Ranks for encoding and decoding, and the tokenizer whose tokens are counted.
RANKS_FILE, COUNTED_FILE = "byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.json"
#: Words per shingle and bit distance of near duplicates.
SHINGLE_WORDS, BIT_DISTANCE = 4, 4
#: Words in the shortest passage that may not repeat.
PASSAGE_WORDS = 35
#: Tokens that fit into one training example.
CONTEXT_TOKENS = 1024


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet").select(*columns)


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by basic kind, a digest of the basic
    kinds' places, and the places of all kinds as ``kind:start:end``."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents", "doc_id", "text")).select("doc_id", "secrets")
    spans = F.col("secrets")
    basic = F.filter(spans, lambda s: s["rank"] < 3)
    return found.select(
        "doc_id",
        *(_count(spans, kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(_listed(basic), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
    )


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near duplicates."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    found = simhash.near_duplicates(docs, SHINGLE_WORDS, BIT_DISTANCE)
    return found.select("doc_id", simhash.fingerprint_text(F.col("fingerprint")).alias("fingerprint"), "component_id")


def document_benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the benchmark items it holds, the highest coverage, and
    whether it is contaminated."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    items = _table(spark, tables_dir, "benchmark", "item_id", "text")
    found = decontaminate.benchmark_matches(docs, items, keep=["doc_id"])
    return found.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.array_sort(F.transform("matches", lambda m: m["item_id"])).alias("item_ids"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["coverage"])), F.lit(0.0)).alias("coverage"),
    )


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: the number of tokens and digests
    of the ids (little-endian unsigned 32-bit integers) and of the decoded bytes."""
    codec = bpe.BytePairCodec.from_file(tokenizer_file(RANKS_FILE))
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    encoded = bpe.encode_and_verify(docs, codec, keep=["doc_id"])
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "ids_sha256", "decoded_sha256")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts, whether it fails the basic rules, and whether it is
    kept: it passes them and lies within the limits of its language and source."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text", "lang", "source")
    measured = cut_lineage(quality.text_metrics(docs, keep=["doc_id", "lang", "source"]))
    judged = quality.judge(measured, quality.quality_thresholds(measured))
    failed = quality.base_failed(F.col("metrics"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select(
        "doc_id", *(F.col("metrics")[c].alias(c) for c in counts), failed.alias("base_failed"), (~failed & F.col("within_limits")).alias("kept")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, by a model that has learnt from
    four fifths of the documents; ``held_out`` marks the others."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = language_id.train(docs.filter(~held_out))
    return language_id.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model, keep=["doc_id", "held_out"])


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of bytes and tokens of every document, whether it is too long for
    one training example, and how many of its characters fit into one."""
    counter = token_counts.PrefixCounter.from_file(tokenizer_file(COUNTED_FILE))
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    return token_counts.count_tokens(docs, counter, CONTEXT_TOKENS, keep=["doc_id"])


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = html_text.extract_text(_table(spark, tables_dir, "pages", "page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that occur more than once: its words,
    those removed, and a digest of the rest."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    left = substrings.remove_duplicates(docs, PASSAGE_WORDS, keep=["doc_id"])
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as 16 indexes into codebooks learnt from all embeddings, the
    squared error of its code, the summed error of its label, and a digest of the codebooks."""
    vectors = _table(spark, tables_dir, "embeddings", "vec_id", "embedding", "label")
    codebooks = vector_codes.train_codebooks(vectors, parts=16, entries=64, rounds=2)
    encoded = vector_codes.encode_vectors(vectors, codebooks, keep=["vec_id", "label"])
    digest = sha256(vector_codes.codebook_text(codebooks).encode()).hexdigest()
    found = vector_codes.with_group_error(encoded, "label")
    return found.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of two or three words in every language."""
    return phrases.collocations(_table(spark, tables_dir, "documents", "lang", "text"), longest=3, least=10, covered=50, top=2000)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable every document is by smoothed word counts and by a language model,
    both learnt from six sevenths of the documents; ``held_out`` marks the others."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False)))
    learnt = docs.filter(~F.col("held_out"))
    counts = cut_lineage(text_scores.token_counts(learnt))
    model = text_scores.train(learnt, counts)
    scored = text_scores.score_texts(docs, model, counts, keep=["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
