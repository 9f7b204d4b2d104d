"""Tables that a stream writes one folder per micro-batch, so that a repeated batch
replaces what it wrote before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def run_batches(stream: DataFrame, checkpoint: str, handler, mode: str = "append") -> None:
    q = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def batch_dir(out: str, batch_id: int) -> str:
    return f"{out.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, out: str, batch_id: int, *partitions: str) -> None:
    df.write.mode("overwrite").partitionBy(*partitions).parquet(batch_dir(out, batch_id))


def read_batches(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """All batch folders of ``out`` (with ``batch_id``); empty when none was written yet."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(out)
    except Exception as e:
        if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
            raise
        return spark.createDataFrame([], full)


def last_batch(spark: SparkSession, out: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """What the last batch (before the batch ``before``) wrote, for tables that every
    batch writes whole and never empty."""
    rows = read_batches(spark, out, schema)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    last = rows.agg(F.max("batch_id")).first()[0]
    return rows.where(F.col("batch_id") == F.lit(last).cast("bigint")).drop("batch_id")
