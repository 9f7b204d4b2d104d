"""The closest pairs of the points in a folder of text files, kept current while files
arrive.

A point is known by its file and line. The pair search orders points by a number, so
each batch numbers all files in name order, and a point's id is its file's number
followed by its line. New files shift the numbers but not the order of known points;
the stored pairs are therefore renumbered, not searched for again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proxima.operators import pairlists
from proxima.operators.lines import classify_lines
from proxima.operators.sizing import broadcast_if_small
from proxima.session import cut_lineage
from proxima.sources.text import number_lines, stream_point_text
from proxima.streaming.batches import last_batch, read_batches, run_batches, write_batch

#: Bits of a point's id that hold its line number.
LINE_BITS = 32

_POINTS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("text_id", T.StringType()),
    T.StructField("collection", T.StringType()),
    T.StructField("vec", T.ArrayType(T.IntegerType())),
])
_REJECTS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
])
_FILES = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("number", T.LongType())])


def _in_name_order(names: DataFrame) -> DataFrame:
    """Number the files by name, from 1. Ranges of names are numbered side by side."""
    ranges = cut_lineage(names.repartitionByRange("file_name").withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = ranges.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy("_range").orderBy("file_name"))
    return ranges.withColumn("_own", own).join(F.broadcast(starts), "_range").select(
        "file_name", (F.col("_start") + F.col("_own")).alias("number"))


def _point_id(number: Column, line: Column) -> Column:
    return F.shiftleft(number, LINE_BITS).bitwiseOR(line)


def _line(point_id: str) -> Column:
    return F.col(point_id).bitwiseAND(F.lit((1 << LINE_BITS) - 1))


def _renumbered(lists: DataFrame, before: DataFrame, now: DataFrame) -> DataFrame:
    """Pair lists whose ids follow the file numbers ``now`` instead of ``before``."""
    moved = before.join(now.withColumnRenamed("number", "_new"), "file_name").select("number", "_new")
    pairs = lists.select("collection", F.explode("pairs").alias("_p")).select("collection", "_p.*")
    for end in ("id_a", "id_b"):
        pairs = pairs.withColumn("number", F.shiftright(end, LINE_BITS)).join(moved, "number")
        pairs = pairs.withColumn(end, _point_id(F.col("_new"), _line(end))).drop("number", "_new")
    kept = pairs.groupBy("collection").agg(F.sort_array(F.collect_list(F.struct("dist_sq", "id_a", "id_b"))).alias("_pairs"))
    return lists.join(kept, "collection", "left").withColumn("pairs", F.coalesce("_pairs", "pairs")).drop("_pairs")


def run_text_folder_pairs(spark: SparkSession, folder: str, out: str, checkpoint: str, collections: DataFrame,
                          max_files: int | None = None) -> None:
    """Load the text files that arrived below ``folder`` since the last run and bring
    each collection's closest pairs up to date.

    Good lines go to ``out/points``, all others with their reason to ``out/quarantine``.
    A file that comes again under the same name is skipped."""
    dims, base = broadcast_if_small(collections), out.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = last_batch(spark, f"{base}/files", _FILES, before=batch_id)
        lines = cut_lineage(classify_lines(number_lines(batch).join(files, "file_name", "left_anti"), dims))
        write_batch(lines.where("reason IS NULL").select(*_POINTS.names), f"{base}/points", batch_id)
        write_batch(lines.where("reason IS NOT NULL").select(*_REJECTS.names), f"{base}/quarantine", batch_id)

        numbers = cut_lineage(_in_name_order(files.select("file_name").union(lines.select("file_name").distinct())))
        points = read_batches(spark, f"{base}/points", _POINTS).where(F.col("batch_id") <= batch_id)
        points = cut_lineage(points.join(broadcast_if_small(numbers), "file_name").select(
            "collection", _point_id(F.col("number"), F.col("line_no")).alias("id"), "vec",
            (F.col("batch_id") == batch_id).alias("changed")))
        lists = last_batch(spark, f"{base}/lists", pairlists.LIST_SCHEMA, before=batch_id)
        lists = cut_lineage(_renumbered(lists, files, numbers))
        write_batch(pairlists.update_lists(lists, points, collections), f"{base}/lists", batch_id)
        write_batch(numbers, f"{base}/files", batch_id)

    run_batches(stream_point_text(spark, folder, max_files), checkpoint, handle)


def read_text_folder_pairs(spark: SparkSession, out: str) -> DataFrame:
    """Each collection's closest pairs of points, named by file and line."""
    base = out.rstrip("/")
    pairs = pairlists.listed_pairs(last_batch(spark, f"{base}/lists", pairlists.LIST_SCHEMA))
    files = last_batch(spark, f"{base}/files", _FILES)
    for end in "ab":
        named = files.select(F.col("file_name").alias(f"file_{end}"), F.col("number").alias("_n"))
        pairs = pairs.join(named, F.shiftright(f"id_{end}", LINE_BITS) == F.col("_n")).drop("_n")
    return pairs.select("collection", "rank", "file_a", _line("id_a").alias("line_a"), "file_b", _line("id_b").alias("line_b"),
                        "dist_sq", "distance")


def read_text_folder_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The lines that are no points, with the reason."""
    return read_batches(spark, f"{out.rstrip('/')}/quarantine", _REJECTS).drop("batch_id")
