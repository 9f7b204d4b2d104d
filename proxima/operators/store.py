"""The point store: validation, current versions and per-collection summaries.

A points row is one version of a point. A version is valid when its vector is
present, holds no null coordinate and has the length (``dim``) of the
collection it names. The current state of a point is its latest valid version;
an invalid later version never replaces an earlier valid one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proxima.functions.vectors import dist_sq, has_null_coordinate, max_abs, n_changed
from proxima.operators.sizing import broadcast_if_small
from proxima.session import cut_lineage


def _vec_length(vec="vec"):
    return F.when(F.col(vec).isNull(), F.lit(None)).otherwise(F.size(vec)).cast("int")


def annotate_versions(points: DataFrame, collections: DataFrame) -> DataFrame:
    """Add ``dim``, ``length`` and ``reason`` (null for a valid row) to points rows.

    ``reason`` is the first failing check: ``unknown_collection``,
    ``null_vector``, ``null_coordinate``, ``wrong_length``.
    """
    dims = collections.select(F.col("name").alias("_cname"), F.col("dim"))
    p = points.join(dims, points["collection"] == dims["_cname"], "left")
    reason = (
        F.when(F.col("_cname").isNull(), F.lit("unknown_collection"))
        .when(F.col("vec").isNull(), F.lit("null_vector"))
        .when(has_null_coordinate("vec"), F.lit("null_coordinate"))
        .when(F.size("vec") != F.col("dim"), F.lit("wrong_length"))
    )
    return p.withColumn("length", _vec_length()).withColumn("reason", reason).drop("_cname")


def valid_versions(points: DataFrame, collections: DataFrame) -> DataFrame:
    """Distinct valid versions: one row per valid ``(point_id, ingested_at)``."""
    a = annotate_versions(points, collections).where(F.col("reason").isNull())
    return a.select("point_id", "collection", "vec", "ingested_at", "source").dropDuplicates(
        ["point_id", "ingested_at"]
    )


def current_points(points: DataFrame, collections: DataFrame, with_source: bool = True) -> DataFrame:
    """Latest valid version of every point, with its number of versions.

    One aggregation keyed by ``point_id``: the distinct count of ``ingested_at``
    and ``max_by`` over valid rows are both combined map-side before the shuffle.
    Fields inside the ``max_by`` struct are not pruned by the optimizer, so a
    caller that does not need ``source`` passes ``with_source=False`` and the
    scan does not read it.
    """
    a = annotate_versions(points, collections)
    valid_at = F.when(F.col("reason").isNull(), F.col("ingested_at"))
    kept = ["collection", "vec", "ingested_at"] + (["source"] if with_source else [])
    agg = a.groupBy("point_id").agg(
        F.count_distinct("ingested_at").alias("n_versions"),
        F.max_by(F.struct(*kept), valid_at).alias("_best"),
    )
    return agg.where(F.col("_best").isNotNull()).select(
        "point_id",
        *[F.col(f"_best.{c}").alias(c) for c in kept],
        F.col("n_versions").cast("bigint").alias("n_versions"),
    )


def point_rejects(points: DataFrame, collections: DataFrame) -> DataFrame:
    """Invalid versions, one row per distinct ``(point_id, ingested_at)``, with the reason."""
    a = annotate_versions(points, collections).where(F.col("reason").isNotNull())
    return a.select("point_id", "ingested_at", "collection", "reason", "dim", "length").dropDuplicates(
        ["point_id", "ingested_at"]
    )


def point_store_summary(points: DataFrame, collections: DataFrame) -> DataFrame:
    """Rows, distinct rows, ids, invalid versions and time range per collection and source."""
    a = annotate_versions(points, collections)
    versions = a.groupBy("collection", "source", "point_id", "ingested_at").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max(F.col("reason").isNotNull().cast("int")).alias("_invalid"),
    )
    return versions.groupBy("collection", "source").agg(
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct_rows"),
        F.count_distinct("point_id").cast("bigint").alias("n_ids"),
        F.sum("_invalid").cast("bigint").alias("n_invalid"),
        F.min("ingested_at").alias("min_at"),
        F.max("ingested_at").alias("max_at"),
    )


def version_drift(points: DataFrame, collections: DataFrame) -> DataFrame:
    """Distance between each point's latest valid version and the valid one before it."""
    v = valid_versions(points, collections)
    # Only the two latest versions matter. A filter on a row number alone lets
    # Spark keep at most two rows per point inside each task before the
    # shuffle, so a point with very many versions does not bring them all to
    # one task; the two rows are then paired by a grouping on the same keys.
    w = Window.partitionBy("point_id").orderBy(F.col("ingested_at").desc())
    top2 = v.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2)
    row = F.struct("collection", "vec", "ingested_at")
    pairs = top2.groupBy("point_id").agg(
        F.min_by(row, "_r").alias("_last"), F.max_by(row, "_r").alias("_prev"), F.count(F.lit(1)).alias("_n"))
    ranked = pairs.where(F.col("_n") == 2).select(
        "point_id", "_last.collection", "_last.vec", "_last.ingested_at",
        F.col("_prev.vec").alias("_prev_vec"), F.col("_prev.ingested_at").alias("_prev_at"),
    ).where(F.size("vec") == F.size("_prev_vec"))
    return ranked.select(
        "point_id",
        "collection",
        F.col("_prev_at").alias("prev_at"),
        F.col("ingested_at").alias("last_at"),
        dist_sq("_prev_vec", "vec").alias("dist_sq"),
        F.sqrt(dist_sq("_prev_vec", "vec").cast("double")).alias("distance"),
        n_changed("_prev_vec", "vec").cast("int").alias("n_changed"),
    )


def coordinate_range_check(current: DataFrame, collections: DataFrame) -> DataFrame:
    """Whether squared distances in each collection are safe in int64 and in float64."""
    dims = collections.select(F.col("name").alias("collection"), "dim")
    agg = current.groupBy("collection").agg(
        F.count(F.lit(1)).alias("n_points"), F.max(max_abs("vec")).alias("max_abs")
    )
    j = agg.join(dims, "collection", "left")
    m = F.col("max_abs").cast("decimal(38,0)")
    bound = (F.lit(4).cast("decimal(38,0)") * F.col("dim").cast("decimal(38,0)") * m * m).cast("decimal(38,0)")
    return j.select(
        "collection",
        F.col("n_points").cast("bigint").alias("n_points"),
        F.col("dim").cast("int").alias("dim"),
        F.col("max_abs").cast("bigint").alias("max_abs"),
        bound.alias("bound"),
        (bound < F.lit(str(2**63)).cast("decimal(38,0)")).alias("safe_int64"),
        (bound < F.lit(str(2**53)).cast("decimal(38,0)")).alias("safe_double"),
    )


def collection_centroids(current: DataFrame) -> DataFrame:
    """Mean vector per collection and the mean squared distance of its points to it.

    Coordinates are exploded by position and averaged with map-side partial
    aggregation; the centroid table has one row per collection and is joined
    back for an exact second pass over the points.
    """
    per_pos = (
        current.select("collection", F.posexplode("vec").alias("pos", "x"))
        .groupBy("collection", "pos")
        .agg(F.avg(F.col("x").cast("double")).alias("mean"))
    )
    centroids = per_pos.groupBy("collection").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "mean"))), lambda s: s["mean"]).alias("centroid")
    )
    sq = F.aggregate(
        F.zip_with("vec", "centroid", lambda x, c: (x.cast("double") - c) * (x.cast("double") - c)),
        F.lit(0.0),
        lambda acc, y: acc + y,
    )
    spread = (
        current.join(broadcast_if_small(centroids), "collection")
        .groupBy("collection")
        .agg(F.count(F.lit(1)).alias("n_points"), F.avg(sq).alias("mean_dist_sq"))
    )
    return spread.join(centroids, "collection").select(
        "collection", F.col("n_points").cast("bigint").alias("n_points"), "centroid", "mean_dist_sq"
    )


def dedup_points(current: DataFrame) -> DataFrame:
    """Collapse points of a collection with equal vectors to the smallest id."""
    g = current.groupBy("collection", "vec").agg(
        F.min("point_id").alias("keep_id"),
        F.count(F.lit(1)).alias("n_points"),
        F.array_sort(F.collect_list("point_id")).alias("_ids"),
    )
    return g.select(
        "collection",
        "keep_id",
        "vec",
        F.col("n_points").cast("bigint").alias("n_points"),
        F.slice("_ids", 2, F.greatest(F.size("_ids") - 1, F.lit(0))).alias("dup_ids"),
    )


def next_point_pairs(current: DataFrame) -> DataFrame:
    """Each point with the next larger ``point_id`` of its collection, and their distance.

    Points are sorted into ranges of about equal size by ``(collection, point_id)``,
    so no window holds a whole collection, however its ids are spread; the last point
    of a range is linked to the first point of the next one through a small
    per-range summary.
    """
    # Written, so that the ranges are the same for both reads.
    pts = cut_lineage(
        current.select("collection", "point_id", "vec")
        .repartitionByRange("collection", "point_id")
        .withColumn("_rng", F.spark_partition_id()))
    w = Window.partitionBy("collection", "_rng").orderBy("point_id")
    inner = pts.withColumn("_next", F.lead(F.struct("point_id", "vec")).over(w))
    firsts = pts.groupBy("collection", "_rng").agg(F.min_by(F.struct("point_id", "vec"), "point_id").alias("_first"))
    wr = Window.partitionBy("collection").orderBy("_rng")
    follow = firsts.select("collection", "_rng", F.lead("_first").over(wr).alias("_follow"))
    linked = inner.join(follow, ["collection", "_rng"], "left").withColumn(
        "_n", F.coalesce("_next", "_follow")
    ).where(F.col("_n").isNotNull())
    d = dist_sq("vec", "_n.vec")
    return linked.select(
        "collection",
        F.col("point_id").alias("id_a"),
        F.col("_n.point_id").alias("id_b"),
        d.alias("dist_sq"),
        F.sqrt(d.cast("double")).alias("distance"),
    )
