"""A point table whose files hold near points, so that lookups read few of them.

The folder has three tables: ``points``, sorted by cells of their segment sums; ``files``,
the range of sums in every file; and ``ids``, the file of every point, sorted by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxima.functions.vectors import dist_sq
from proxima.operators.segments import least_dist_sq, segment_sums, sum_ranges, with_cells
from proxima.operators.sizing import broadcast_if_small
from proxima.session import cut_lineage, refuse_existing

#: Points per file, and files that a table has at least.
FILE_POINTS, LEAST_FILES = 100_000, 32


def write_clustered(points: DataFrame, folder: str) -> None:
    """Write ``points`` (``point_id, collection, vec`` and any other columns) to the new
    ``folder``."""
    spark = points.sparkSession
    refuse_existing(spark, folder)
    placed = cut_lineage(with_cells(points))
    n_files = max(LEAST_FILES, placed.count() // FILE_POINTS)
    ordered = placed.repartitionByRange(n_files, "collection", "cell", "point_id").sortWithinPartitions("collection", "cell", "point_id")
    ordered.drop("sums", "cell").write.parquet(f"{folder}/points")
    written = spark.read.parquet(f"{folder}/points").select("point_id", "collection", "vec", F.col("_metadata.file_name").alias("file"))
    written.withColumn("sums", segment_sums()).groupBy("file", "collection").agg(
        F.max(F.size("vec")).alias("dim"), *sum_ranges()).write.parquet(f"{folder}/files")
    written.select("point_id", "file").repartitionByRange(n_files, "point_id").sortWithinPartitions("point_id").write.parquet(f"{folder}/ids")


def _read_files(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """The points in the given files. Their names are gathered: they are few, or the
    search is as wide as the table."""
    paths = [f"{folder}/points/{r.file}" for r in files.collect()]
    schema = spark.read.parquet(f"{folder}/points").schema
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def find_near(spark: SparkSession, folder: str, ids: DataFrame, max_dist_sq: int) -> tuple[DataFrame, DataFrame]:
    """All stored points within ``max_dist_sq`` of the given ones (``point_id``) in their
    collections: ``given_id, point_id, collection, dist_sq, distance``; and a report of one
    row: ``files_read`` of the ``files`` that the table has. A given point does not find
    itself; unknown ids find nothing."""
    if max_dist_sq < 0:
        raise ValueError("max_dist_sq must be non-negative")
    files, wanted = spark.read.parquet(f"{folder}/files"), broadcast_if_small(ids.select("point_id").distinct())
    homes = cut_lineage(spark.read.parquet(f"{folder}/ids").join(wanted, "point_id", "left_semi").select("file").distinct())
    given = _read_files(spark, folder, homes).join(wanted, "point_id", "left_semi")
    given = cut_lineage(given.select(F.col("point_id").alias("given_id"), "collection", F.col("vec").alias("given"), segment_sums().alias("sums")))
    bound = least_dist_sq(F.col("low"), F.col("high"), F.col("sums"), F.col("sums"), F.col("dim"))
    may = cut_lineage(files.join(broadcast_if_small(given), "collection").where(bound <= max_dist_sq).select("file").distinct())
    near = _read_files(spark, folder, may).select("point_id", "collection", "vec").join(broadcast_if_small(given), "collection")
    near = near.where("point_id != given_id").withColumn("dist_sq", dist_sq("given", "vec")).where(F.col("dist_sq") <= max_dist_sq)
    report = may.union(homes).agg(F.count_distinct("file").alias("files_read")).crossJoin(files.agg(F.count_distinct("file").alias("files")))
    return near.select("given_id", "point_id", "collection", "dist_sq", F.sqrt(F.col("dist_sq").cast("double")).alias("distance")), report
