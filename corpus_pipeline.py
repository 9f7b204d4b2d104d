"""From raw documents to token ids in five stages.

1. quality rules: documents that fail them go;
2. near duplicates: one document of each group stays;
3. benchmark passages: documents that hold one go;
4. secrets: they are masked inside the texts;
5. tokens: each text gets its token ids and a digest of what they decode to.

Every stage reads all that the one before it kept and writes its result to the
shared checkpoint folder, so a lost executor costs a part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxima.llm import bpe, decontaminate, quality, secret_scan, simhash
from proxima.llm.queries import BIT_DISTANCE, RANKS_FILE, SHINGLE_WORDS, tokenizer_file
from proxima.operators.sizing import broadcast_if_small
from proxima.session import cut_lineage, shared_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the basic rules and the limits of their language and
    source. The texts are measured twice, once for the limits and once to be judged,
    because that is cheaper than to shuffle or store them."""
    counts = cut_lineage(quality.text_metrics(docs, keep=["lang", "source"]))
    judged = quality.judge(quality.text_metrics(docs), quality.quality_thresholds(counts))
    return judged.filter(F.col("within_limits") & ~quality.base_failed(F.col("metrics"))).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates. Of rows
    that repeat both id and text one stays; ids may be null."""
    own = F.struct("doc_id", F.xxhash64("text").alias("text_key"))
    found = cut_lineage(simhash.near_duplicates(docs.select(own.alias("doc_id"), "text"), SHINGLE_WORDS, BIT_DISTANCE))
    others = found.filter("doc_id != component_id").select("doc_id.*").distinct()
    others = others.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text_key"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_text_key"))
    kept = docs.join(broadcast_if_small(others), same, "left_anti")
    repeated = found.filter("doc_id = component_id").groupBy("doc_id").count().filter("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontaminate.benchmark_matches(docs, items).filter(F.size("matches") == 0).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked and ``n_chars`` to match."""
    found = secret_scan.find_secrets(docs)
    some = F.size("secrets") > 0
    masked = found.withColumn("text", F.when(some, secret_scan.redact(F.col("text"), F.col("secrets"))).otherwise(F.col("text")))
    return masked.withColumn("n_chars", F.when(some, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def add_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the token ids of their whole texts. The ids are decoded again;
    ``decoded_sha256`` equals the text's own digest if nothing was lost."""
    codec = bpe.BytePairCodec.from_file(tokenizer_file(RANKS_FILE))
    return bpe.encode_and_verify(docs, codec).drop("ids_sha256")


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("token ids", add_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table of documents in ``sf_dir``."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), shared_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(path := f"{folder}/{number}")
        docs = spark.read.parquet(path)
    return docs
