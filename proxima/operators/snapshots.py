"""The point store as a snapshot plus the batches of changes since.

A snapshot holds the newest event of every point, deletes included, so a late change is
still recognised as older. The next one is made from it and the batches that it does not
cover; no older batch is read again. Each is written to a folder of its own and counts
only once it is marked complete, so a stop at any moment leaves the one before in force.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxima.operators.changes import _event_key, change_events, version_events

#: Distinct batches that a snapshot adds to the one before it.
EVERY = 4
_MARK = "_COMPLETE"


def _path(spark: SparkSession, path: str):
    """A Hadoop path and its file system."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def complete_snapshots(spark: SparkSession, folder: str) -> dict[int, str]:
    """The complete snapshots in ``folder`` by the last batch they cover."""
    root, files = _path(spark, f"{folder}/snapshots")
    if not files.exists(root):
        return {}
    paths = [x.getPath().toString() for x in files.listStatus(root)]
    done = [p for p in paths if files.exists(_path(spark, f"{p}/{_MARK}")[0])]
    return {int(p.rsplit("/", 1)[1].split("_")[0]): p for p in done}


def _write_snapshot(events: DataFrame, folder: str, batch_no: int) -> str:
    spark, path = events.sparkSession, f"{folder}/snapshots/{batch_no}_{uuid.uuid4().hex[:12]}"
    newest = events.groupBy("point_id").agg(F.max(F.struct(_event_key().alias("key"), *events.columns[1:])).alias("e"))
    newest.select("point_id", *(f"e.{c}" for c in events.columns[1:])).write.parquet(path)
    mark, files = _path(spark, f"{path}/{_MARK}")
    files.create(mark).close()
    return path


def keep_snapshots(current: DataFrame, changes: DataFrame, collections: DataFrame, folder: str, every: int = EVERY) -> None:
    """Take a snapshot of the store after every ``every`` distinct batches of ``changes``
    and after the last one. ``current`` is the store before the first batch. Continues
    after the newest complete snapshot in ``folder``; with no new batch, nothing is done.

    Changes are copied to ``folder`` as they are delivered; this run's copies are removed
    once a snapshot covers them."""
    spark = current.sparkSession
    numbers = sorted(r.batch_no for r in changes.select("batch_no").distinct().collect())
    if not numbers:
        return
    done = complete_snapshots(spark, folder)
    newest = max(done, default=numbers[0] - 1)
    path = done.get(newest) or _write_snapshot(version_events(current), folder, newest)
    for at in range(0, len(numbers), every):
        group = [n for n in numbers[at : at + every] if n > newest]
        if not group:
            continue
        copy = f"{folder}/batches/{group[0]}_{uuid.uuid4().hex[:12]}"
        delivered = changes.where(F.col("batch_no").between(group[0], group[-1]))
        change_events(delivered, collections).write.parquet(copy)
        stored = spark.read.parquet(path)
        path, newest = _write_snapshot(stored.unionByName(spark.read.parquet(copy)), folder, group[-1]), group[-1]
        written, files = _path(spark, copy)
        files.delete(written, True)


def stored_points(snapshot: DataFrame) -> DataFrame:
    """The points of a snapshot: ``point_id, collection, vec, updated_at``."""
    return snapshot.where("op != 'delete'").select("point_id", "collection", "vec", F.col("time").alias("updated_at"))


def snapshot_summary(spark: SparkSession, folder: str, since: int) -> DataFrame:
    """Per complete snapshot that covers a batch from ``since`` on, and collection:
    ``batch_no, collection, n_points, coordinate_sum, last_updated_at``."""
    total = F.aggregate("vec", F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    found = spark.createDataFrame([], "batch_no int, collection string, n_points long, coordinate_sum long, last_updated_at timestamp_ntz")
    for batch_no, path in sorted(complete_snapshots(spark, folder).items()):
        if batch_no >= since:
            found = found.union(stored_points(spark.read.parquet(path)).groupBy("collection").agg(
                F.count(F.lit(1)).alias("n"), F.sum(total).alias("s"), F.max("updated_at").alias("t"),
            ).select(F.lit(batch_no), "collection", "n", "s", "t"))
    return found
