"""Structured Streaming jobs over arriving Parquet files.

Every ``run_*`` function starts a streaming query over the files of a source
folder, runs it until the files present are processed (``availableNow``) and
returns. Progress lives in ``checkpoint``: calling the same function again with
the same checkpoint after more files arrive continues where it stopped, without
reading a file twice.

Jobs that maintain a table do it merge-on-read. Inside ``foreachBatch`` each
micro-batch writes its contribution into its own ``batch_id=<n>`` folder with
mode ``overwrite``. A batch that is replayed after a failure (Spark replays the
same input for the same batch id from its offset log) replaces exactly what it
wrote before, so the tables are exactly-once even though the sink is not
transactional. Each ``read_*`` function merges the batch folders into the
table's current state; the merge is an aggregation whose result does not depend
on the order of the batches, so late data and replays cannot undo newer data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proxima.operators import changes as C
from proxima.operators import lines as L
from proxima.operators import pairlists
from proxima.operators import readings as R
from proxima.operators import store as S
from proxima.operators.sizing import broadcast_if_small
from proxima.session import cut_lineage
from proxima.streaming.batches import last_batch, read_batches, run_batches, write_batch


def _source(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    # Only the declared columns: folder names such as ``round=3`` must not add any.
    return r.parquet(path).select(*schema.names)


# ---------------------------------------------------------------- readings


_SEEN_SCHEMA = T.StructType([T.StructField("reading_id", T.LongType()), T.StructField("received_day", T.DateType())])


def _first_deliveries(rows: DataFrame, seen: str, batch_id: int) -> DataFrame:
    """Those of a batch's ``rows`` whose reading no other batch under ``seen`` holds.
    ``rows`` holds each reading once, with ``received_day``, and is read twice, so it
    should be persisted. Copies of a reading share ``received_at``, so only the stored
    days that the batch touches are read, however late a reading comes. The rows
    that a failed attempt at this batch left behind do not count as seen."""
    days = [r["received_day"] for r in rows.select("received_day").distinct().collect()]
    stored = read_batches(rows.sparkSession, seen, _SEEN_SCHEMA)
    stored = stored.where((F.col("batch_id") != batch_id) & F.col("received_day").isin(days))
    return rows.join(stored.select("received_day", "reading_id"), ["received_day", "reading_id"], "left_anti")


def run_readings_dedup(spark: SparkSession, source: str, out: str, checkpoint: str,
                       schema: T.StructType, max_files: int | None = None) -> None:
    """Store every reading once, its first delivery, in the Parquet table ``out``,
    partitioned by the day it was received. A reading may arrive any time late."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["reading_id"]).withColumn("received_day", F.to_date("received_at")).persist()
        try:
            write_batch(_first_deliveries(rows, out, batch_id), out, batch_id, "received_day")
        finally:
            rows.unpersist()

    run_batches(_source(spark, source, schema, max_files), checkpoint, handle)


def read_readings_dedup(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).drop("batch_id", "received_day")


def accepted_in_time(ts="ts", received="received_at"):
    """A reading is accepted when it arrives at most one day after the end of its day."""
    return F.col(received) <= F.to_date(ts).cast("timestamp_ntz") + F.expr("INTERVAL 2 DAYS")


DAILY_TOTALS_SCHEMA = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("total", T.LongType()),
    T.StructField("n_readings", T.LongType()),
])


def run_daily_totals(spark: SparkSession, source: str, out: str, checkpoint: str,
                     schema: T.StructType, max_files: int | None = None) -> None:
    """Per sensor and day: total of good values and number of readings, counting
    only readings that arrive at most one day after their day ends.

    Too-late readings are dropped by a filter on their own timestamps, so the
    result does not depend on how fast the stream is processed. Each batch writes
    its partial totals and the ids it holds, so that redeliveries are not counted
    again.
    """
    accepted = _source(spark, source, schema, max_files).where(accepted_in_time())
    seen = f"{out.rstrip('/')}-seen"

    def handle(delivered: DataFrame, batch_id: int) -> None:
        rows = delivered.select(
            "reading_id", "series_id", F.to_date("ts").alias("day"), "value", F.to_date("received_at").alias("received_day"),
        ).dropDuplicates(["reading_id"]).persist()
        good = F.when(F.col("value").isNotNull() & (F.col("value") >= 0), F.col("value").cast("bigint"))
        try:
            part = _first_deliveries(rows, seen, batch_id).groupBy("series_id", "day").agg(
                F.coalesce(F.sum(good), F.lit(0)).cast("bigint").alias("total"),
                F.count(F.lit(1)).cast("bigint").alias("n_readings"),
            )
            write_batch(part, out, batch_id)
            write_batch(rows.select("reading_id", "received_day"), seen, batch_id, "received_day")
        finally:
            rows.unpersist()

    run_batches(accepted, checkpoint, handle)


def read_daily_totals(spark: SparkSession, out: str) -> DataFrame:
    parts = read_batches(spark, out, DAILY_TOTALS_SCHEMA)
    return parts.groupBy("series_id", "day").agg(
        F.sum("total").cast("bigint").alias("total"),
        F.sum("n_readings").cast("bigint").alias("n_readings"),
    )


_WINNER_SCHEMA = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("reading_id", T.LongType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
])


def run_daily_vectors(spark: SparkSession, source: str, out: str, checkpoint: str,
                      schema: T.StructType, max_files: int | None = None) -> None:
    """Maintain the 30-day vectors of daily totals from clean readings.

    Each batch writes the winning delivery of every ``(series_id, ts)`` it holds
    (latest ``received_at``, ties to the larger ``reading_id``). The winner over all
    batches is the one that counts, so redeliveries change nothing and a correction
    replaces its earlier reading whenever it arrives."""
    readings = _source(spark, source, schema, max_files).where(R.in_span())
    run_batches(readings, checkpoint, lambda batch, batch_id: write_batch(R.winning_readings(batch), out, batch_id))


def read_daily_vectors(spark: SparkSession, out: str, series: DataFrame) -> DataFrame:
    return R.with_kind(R.daily_vectors(R.clean_readings(read_batches(spark, out, _WINNER_SCHEMA))), series)


# ------------------------------------------------------------ change feed

_EVENT_SCHEMA = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("collection", T.StringType()),
    T.StructField("vec", T.ArrayType(T.IntegerType())),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("kind", T.IntegerType()),
    T.StructField("change_id", T.LongType()),
])


def _last_per_point(events: DataFrame) -> DataFrame:
    """The deciding event of each point among ``events``, keeping its order key."""
    key = F.struct("time", "kind", F.coalesce("change_id", F.lit(-(2**63))))
    g = events.groupBy("point_id").agg(
        F.max_by(F.struct("op", "collection", "vec", "time", "kind", "change_id"), key).alias("_e"))
    return g.select("point_id", "_e.*")


def seed_point_store(points: DataFrame, collections: DataFrame, out: str) -> None:
    """Write the current valid versions of the store as the table's first events."""
    cur = S.current_points(points, collections, with_source=False).select("point_id", "collection", "vec", "ingested_at")
    _last_per_point(C.version_events(cur)).write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch_id=-1")


def run_change_batches(spark: SparkSession, source: str, out: str, checkpoint: str,
                       schema: T.StructType, collections: DataFrame, max_files: int | None = None) -> None:
    """Apply delivered change batches to the point table seeded by :func:`seed_point_store`.

    Each micro-batch writes the deciding event of every point it touches and a
    row per delivered ``batch_no`` it applied (the ``applied`` log). The table
    is the latest event per point over all batches, ordered by event time, not
    by delivery, so a late change never overwrites a newer event, and applying
    a batch again changes nothing.
    """
    s = _source(spark, source, schema, max_files)
    dims = broadcast_if_small(collections)

    def handle(batch: DataFrame, batch_id: int) -> None:
        events = C.change_events(batch, dims)
        write_batch(_last_per_point(events), f"{out.rstrip('/')}/events", batch_id)
        applied = batch.groupBy("batch_no").agg(F.count(F.lit(1)).cast("bigint").alias("n_changes"))
        write_batch(applied, f"{out.rstrip('/')}/applied", batch_id)

    run_batches(s, checkpoint, handle)


def read_change_batches(spark: SparkSession, out: str) -> DataFrame:
    """The point table: one row per point whose deciding event is not a delete."""
    events = read_batches(spark, f"{out.rstrip('/')}/events", _EVENT_SCHEMA).drop("batch_id")
    last = _last_per_point(events)
    return last.where(F.col("op") != "delete").select(
        "point_id", "collection", "vec", F.col("time").alias("updated_at"))


def read_applied_batches(spark: SparkSession, out: str) -> DataFrame:
    """Delivered batch numbers already applied, with their change counts."""
    applied = T.StructType([T.StructField("batch_no", T.LongType()), T.StructField("n_changes", T.LongType())])
    return read_batches(spark, f"{out.rstrip('/')}/applied", applied).groupBy("batch_no").agg(
        F.sum("n_changes").alias("n_changes"))


# ------------------------------------------------------------ text files

POINT_ROW_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("text_id", T.StringType()),
    T.StructField("collection", T.StringType()),
    T.StructField("vec", T.ArrayType(T.IntegerType())),
])

_FILE_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())])


def run_point_lines_load(spark: SparkSession, source: str, out: str, checkpoint: str,
                         schema: T.StructType, collections: DataFrame, max_files: int | None = None) -> None:
    """Load newly arrived line files: good lines to ``out/points``, bad lines
    with their reason to ``out/quarantine``. A text file arrives whole; one whose name
    an earlier batch already loaded (``out/files``) is skipped."""
    s = _source(spark, source, schema, max_files)
    dims = broadcast_if_small(collections)

    def handle(batch: DataFrame, batch_id: int) -> None:
        names = f"{out.rstrip('/')}/files"
        write_batch(batch.select("file_name").distinct(), names, batch_id)
        loaded = read_batches(spark, names, _FILE_SCHEMA).where(F.col("batch_id") < batch_id)
        c = L.classify_lines(batch.join(loaded, "file_name", "left_anti").select(*batch.columns), dims).persist()
        try:
            good = c.where(F.col("reason").isNull()).select("line_id", "text_id", "collection", "vec")
            write_batch(good, f"{out.rstrip('/')}/points", batch_id)
            bad = c.where(F.col("reason").isNotNull()).select(*batch.columns, "reason")
            write_batch(bad, f"{out.rstrip('/')}/quarantine", batch_id)
        finally:
            c.unpersist()

    run_batches(s, checkpoint, handle)


def read_point_lines_load(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out.rstrip('/')}/points", POINT_ROW_SCHEMA).drop("batch_id")


def read_point_lines_quarantine(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    q = T.StructType(list(schema.fields) + [T.StructField("reason", T.StringType())])
    return read_batches(spark, f"{out.rstrip('/')}/quarantine", q).drop("batch_id")


# ------------------------------------------------------------ closest pairs

_VERSION_SCHEMA = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("collection", T.StringType()),
    T.StructField("vec", T.ArrayType(T.IntegerType())),
    T.StructField("ingested_at", T.TimestampNTZType()),
])


def _versions_now(spark: SparkSession, versions: str, batch_id: int) -> DataFrame:
    """Every point's latest version up to a batch, and whether that batch brought it.
    A version delivered again keeps its first batch."""
    known = read_batches(spark, versions, _VERSION_SCHEMA).where(F.col("batch_id") <= batch_id)
    latest = known.groupBy("point_id").agg(
        F.max_by(F.struct("collection", "vec", "batch_id"), F.struct("ingested_at", -F.col("batch_id"))).alias("_v"))
    return latest.select("_v.collection", F.col("point_id").alias("id"), "_v.vec", (F.col("_v.batch_id") == batch_id).alias("changed"))


def run_closest_pairs(spark: SparkSession, source: str, out: str, checkpoint: str,
                      schema: T.StructType, collections: DataFrame, max_files: int | None = None) -> None:
    """Keep each collection's ``top_k`` closest pairs current as point versions arrive.

    State is the table of vectors (``out/versions``: every batch's latest valid version
    per point) and the lists of closest pairs after each batch (``out/lists``). A batch
    compares only the points it changed with the current ones and merges the result
    with the pairs whose points stayed as they were; see :mod:`proxima.operators.pairlists`."""
    s = _source(spark, source, schema, max_files)
    dims = broadcast_if_small(collections)
    base = out.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = S.valid_versions(batch, dims).groupBy("point_id").agg(
            F.max_by(F.struct("collection", "vec", "ingested_at"), "ingested_at").alias("_v"))
        write_batch(valid.select("point_id", "_v.*"), f"{base}/versions", batch_id)
        points = cut_lineage(_versions_now(spark, f"{base}/versions", batch_id))
        lists = last_batch(spark, f"{base}/lists", pairlists.LIST_SCHEMA, before=batch_id)
        write_batch(pairlists.update_lists(lists, points, collections), f"{base}/lists", batch_id)

    run_batches(s, checkpoint, handle)


def read_closest_pairs(spark: SparkSession, out: str) -> DataFrame:
    """Each collection's closest pairs after the last batch."""
    return pairlists.listed_pairs(last_batch(spark, f"{out.rstrip('/')}/lists", pairlists.LIST_SCHEMA))
