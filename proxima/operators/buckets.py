"""Bucketed layout of the two-stage top-k job.

Points are hashed to signed bucket ids (signature, then string fold); buckets
are paired (every unordered pair of different non-empty buckets of a
collection), each pair's points are merged, a local top-k search runs per
merged pair, and the local results are deduplicated and ranked. Because two
points of different buckets meet in exactly one bucket pair and two points of
one bucket meet in every pair holding that bucket, the union of the local
results contains the global top-k whatever the hash does: the bucketed search
is exact, and buckets only divide the work.

Only bucket ids and counts are paired (one row per bucket, not per point), and
the merge is an equi-join of points to their bucket pairs, so no step pairs
member lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proxima.functions.hashing import bucket_of, signature
from proxima.operators import pairsearch
from proxima.operators.sizing import broadcast_if_small
from proxima.session import cut_lineage

#: Modulus of the coarse bucket hash.
COARSE_MODULUS = 7
#: Broadcast the per-range row offsets of the score ranking up to this many rows.
OFFSET_BROADCAST_ROWS = 200_000
#: Models are one row per collection with a dim x dim matrix; broadcast up to this many.
MODEL_BROADCAST_ROWS = 1000


def projection_models(projections: DataFrame, collections: DataFrame, proj_set: str) -> DataFrame:
    """One row per collection: ``collection, bucket_modulus, top_k, model`` where
    ``model`` is the projection set's ``struct(direction, offset, width)`` list in
    ``hash_no`` order. Its size is bounded by the projections table."""
    p = projections.where(F.col("proj_set") == proj_set)
    models = p.groupBy("collection_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("hash_no", "direction", "offset", "width"))),
            lambda s: F.struct(s["direction"].alias("direction"), s["offset"].alias("offset"), s["width"].alias("width")),
        ).alias("model")
    )
    c = collections.select("collection_id", F.col("name").alias("collection"), "bucket_modulus", "top_k")
    return c.join(models, "collection_id").drop("collection_id")


def _signature_kernel(params: dict, vec_col: str):
    """Per Arrow batch: the signature of every row's vector under its
    collection's projections, as one matrix product per collection.

    Directions and offsets are multiples of 1/1024, so the products and sums are
    exact in doubles whatever the summation order; the division, clamping and
    truncation toward zero are the same operations as the column expression
    :func:`proxima.functions.hashing.signature`."""

    def kernel(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        lo, hi = -(2.0**31), 2.0**31 - 1
        for b in batches:
            n = b.num_rows
            vec = b.column(b.schema.get_field_index(vec_col))
            coll = b.column(b.schema.get_field_index("collection")).to_numpy(zero_copy_only=False)
            sig_rows = [None] * n
            for c in np.unique(coll.astype(object)):
                dirs, offs, widths = params[c]
                rows = np.nonzero(coll == c)[0]
                sub = pc.take(vec, pa.array(rows))
                if sub.null_count or sub.flatten().null_count:
                    raise ValueError("signature: a vector or coordinate is null")
                lens = pc.list_value_length(sub).to_numpy(zero_copy_only=False)
                if (lens != dirs.shape[1]).any():
                    raise ValueError(f"signature: a vector of {c!r} does not have the projections' length")
                X = sub.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), dirs.shape[1])
                S = np.trunc(np.clip((X @ dirs.T + offs) / widths, lo, hi)).astype(np.int32)
                for i, r in enumerate(rows):
                    sig_rows[r] = S[i]
            flat = np.concatenate(sig_rows).astype(np.int32) if n else np.empty(0, np.int32)
            sizes = np.array([len(x) for x in sig_rows], dtype=np.int32) if n else np.empty(0, np.int32)
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            sig = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type=pa.int32()))
            yield pa.RecordBatch.from_arrays(list(b.columns) + [sig], names=list(b.schema.names) + ["sig"])

    return kernel


def lsh_signatures(points: DataFrame, models: DataFrame, vec_col: str = "vec") -> DataFrame:
    """Add ``sig`` to points (``collection, vec`` columns) of collections with a model.

    The models (one row per collection, bounded by the projections table) are
    counted first; within the broadcast limit they travel with the task code
    and signatures are computed by a NumPy matrix product per Arrow batch.
    Beyond it, the column expression runs after a planner-chosen join."""
    m = models.select("collection", "model")
    if m.count() > MODEL_BROADCAST_ROWS:
        length = F.size(F.col("model")[0]["direction"])
        wrong = F.col(vec_col).isNull() | F.exists(vec_col, lambda x: x.isNull()) | (F.size(vec_col) != length)
        checked = F.when(wrong, F.raise_error(F.lit("signature: a vector is null, holds a null or has the wrong length")))
        sig = checked.otherwise(signature("model", vec_col))
        return points.join(m, "collection").withColumn("sig", sig).drop("model")
    params = {}
    for r in m.collect():
        import numpy as np

        params[r["collection"]] = (
            np.array([list(x["direction"]) for x in r["model"]], dtype=np.float64),
            np.array([x["offset"] for x in r["model"]], dtype=np.float64),
            np.array([x["width"] for x in r["model"]], dtype=np.float64),
        )
    names = [F.lit(c) for c in params] or [F.lit(None).cast("string")]
    kept = points.where(F.col("collection").isin(*names))
    out_schema = T.StructType(list(kept.schema.fields) + [T.StructField("sig", T.ArrayType(T.IntegerType()))])
    return kept.mapInArrow(_signature_kernel(params, vec_col), out_schema)


def assign_buckets(points: DataFrame, models: DataFrame, modulus: int | None = None,
                   keep_signature: bool = False) -> DataFrame:
    """Add ``bucket`` to points: signature under the model, folded, modulo the
    collection's ``bucket_modulus`` (or ``modulus`` when given). With
    ``keep_signature``, also ``signature``, the signature as text."""
    signed = lsh_signatures(points, models)
    if keep_signature:
        signed = signed.withColumn("signature", F.array_join(F.col("sig").cast("array<string>"), " "))
    if modulus is not None:
        return signed.withColumn("bucket", bucket_of("sig", F.lit(modulus))).drop("sig")
    mods = broadcast_if_small(models.select("collection", "bucket_modulus"), max_rows=MODEL_BROADCAST_ROWS)
    j = signed.join(mods, "collection")
    return j.withColumn("bucket", bucket_of("sig", F.col("bucket_modulus"))).drop("sig", "bucket_modulus")


def bucket_sizes(bucketed: DataFrame, id_col: str = "point_id") -> DataFrame:
    """One row per non-empty bucket: ``collection, bucket, n_points, member_ids``."""
    return bucketed.groupBy("collection", "bucket").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_points"),
        F.array_sort(F.collect_list(id_col)).alias("member_ids"),
    )


def bucket_counts(bucketed: DataFrame) -> DataFrame:
    return bucketed.groupBy("collection", "bucket").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def bucket_pairs(bucketed: DataFrame) -> DataFrame:
    """Every unordered pair of different non-empty buckets per collection, larger id first."""
    return pairs_of_buckets(bucket_counts(bucketed))


def pairs_of_buckets(counts: DataFrame) -> DataFrame:
    """Bucket pairs from per-bucket counts (``collection, bucket, n``).

    A collection has at most 2 * modulus - 1 buckets, so the counts are bounded
    by the moduli, not by the data. The lower side is broadcast after a size
    check: a plain equi-join on ``collection`` would send every bucket of a
    collection, and all of its up to B(B-1)/2 pairs, to one task, while the
    broadcast join emits the pairs of each upper bucket in the task that holds
    it."""
    hi = counts.select("collection", F.col("bucket").alias("bucket_hi"), F.col("n").alias("n_hi"))
    lo = counts.select("collection", F.col("bucket").alias("bucket_lo"), F.col("n").alias("n_lo"))
    pairs = hi.join(broadcast_if_small(lo), "collection").where(F.col("bucket_hi") > F.col("bucket_lo"))
    return pairs.select("collection", "bucket_hi", "bucket_lo", "n_hi", "n_lo")


def merged_bucket_pairs(bucketed: DataFrame, pairs: DataFrame | None = None, id_col: str = "point_id") -> DataFrame:
    """The points of both buckets of every bucket pair, with ``side`` 'hi' or 'lo'.

    Keeps all other columns of ``bucketed`` (such as ``vec``)."""
    if pairs is None:
        pairs = bucket_pairs(bucketed)
    sides = pairs.select(
        "collection", "bucket_hi", "bucket_lo",
        F.explode(F.array(
            F.struct(F.col("bucket_hi").alias("bucket"), F.lit("hi").alias("side")),
            F.struct(F.col("bucket_lo").alias("bucket"), F.lit("lo").alias("side")),
        )).alias("_s"),
    ).select("collection", "bucket_hi", "bucket_lo", F.col("_s.bucket").alias("bucket"), F.col("_s.side").alias("side"))
    return sides.join(bucketed, ["collection", "bucket"]).drop("bucket")


def local_closest_pairs(bucketed: DataFrame, pairs: DataFrame, k: str, id_col: str = "point_id") -> DataFrame:
    """Top-k closest pairs among the merged points of every bucket pair; the column ``k``
    of ``bucketed`` holds each collection's k.

    A bucket's own pairs are the same in all bucket pairs that hold it, so they are
    searched for once. The k-th of both buckets' own pairs bounds how far apart points of
    different buckets may still be, and only those within it are compared."""
    group = ["collection", "bucket_hi", "bucket_lo"]
    inside = cut_lineage(pairsearch.closest_pairs(bucketed, k, ["collection", "bucket"], id_col))
    ks = broadcast_if_small(bucketed.groupBy("collection").agg(F.max(k).alias("_most")))
    sides = pairs.select(*group, F.explode(F.array("bucket_hi", "bucket_lo")).alias("bucket"))
    own = sides.join(inside, ["collection", "bucket"]).select(*group, "id_a", "id_b", "dist_sq").join(ks, "collection")
    own = cut_lineage(pairsearch.top_pairs(own, group, F.col("_most")))
    last = own.where("rank = _most").select(*group, F.col("dist_sq").cast("double").alias("_last"))
    reach = sides.join(last, group, "left").groupBy("collection", "bucket").agg(
        F.max(F.coalesce("_last", F.lit(float("inf")))).alias("_reach"))
    between = pairsearch.closest_pairs_between(
        bucketed.join(broadcast_if_small(cut_lineage(reach)), ["collection", "bucket"]), "bucket", "_reach", k, ["collection"], id_col)
    between = between.select("collection", F.col("part_hi").cast("int").alias("bucket_hi"), F.col("part_lo").cast("int").alias("bucket_lo"),
                             "id_a", "id_b", "dist_sq").join(ks, "collection")
    ranked = pairsearch.top_pairs(own.drop("rank").unionByName(between), group, F.col("_most"))
    return ranked.select(*group, F.col("rank").cast("int").alias("rank"), "id_a", "id_b", "dist_sq",
                         F.sqrt(F.col("dist_sq").cast("double")).alias("distance"))


def distinct_local_pairs(local: DataFrame) -> DataFrame:
    """One row per distinct point pair of the local results, with the number of groups."""
    return local.groupBy("collection", "id_a", "id_b").agg(
        F.min("dist_sq").alias("dist_sq"),
        F.min("distance").alias("distance"),
        F.count(F.lit(1)).cast("bigint").alias("n_groups"),
    )


def best_pair_per_bucket_pair(local: DataFrame) -> DataFrame:
    """The rank-1 pair of each bucket pair's local result."""
    return local.where(F.col("rank") == 1).select(
        "collection", "bucket_hi", "bucket_lo", "id_a", "id_b", "dist_sq", "distance"
    )


def ranked_bucket_pair_scores(best: DataFrame, rank_bins: int | None = None) -> DataFrame:
    """All per-bucket-pair scores ranked per collection by ascending distance, no limit.

    A collection can have up to B(B-1)/2 bucket pairs, so the ranking is not one
    window per collection. The scores are range-partitioned into ``rank_bins``
    ranges (default: the session's shuffle partitions) on the whole sort key
    ``(collection, dist_sq, id_a, id_b, bucket_hi, bucket_lo)``. That key is
    unique per row, so the sampled range bounds also split a distance value
    shared by a large share of the pairs by its tie-breakers. Each range's
    partition number becomes its bin and is written with the scores to the
    shared checkpoint folder, so it is fixed for the two reads that follow.
    Within a collection every row of bin b sorts before every row of bin b + 1,
    so a row's rank is the number of the collection's rows in lower bins (a
    running sum over one count per bin) plus its row number inside its bin: the
    ranks are exact and no task holds more than one range."""
    order = ["dist_sq", "id_a", "id_b", "bucket_hi", "bucket_lo"]
    if rank_bins is None:
        rank_bins = int(best.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scores = best.select("collection", "bucket_hi", "bucket_lo", "id_a", "id_b", "dist_sq")
    tagged = cut_lineage(
        scores.repartitionByRange(max(rank_bins, 1), "collection", *order).withColumn("_bin", F.spark_partition_id()))
    # At most rank_bins rows per collection.
    counts = tagged.groupBy("collection", "_bin").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy("collection").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("collection", "_bin", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    local = Window.partitionBy("collection", "_bin").orderBy(*order)
    ranked = tagged.join(broadcast_if_small(offsets, max_rows=OFFSET_BROADCAST_ROWS), ["collection", "_bin"]).withColumn(
        "rank", (F.col("_off") + F.row_number().over(local)).cast("bigint"))
    return ranked.select("collection", "rank", "bucket_hi", "bucket_lo", "id_a", "id_b", "dist_sq")


def bucket_pair_work(pairs: DataFrame) -> DataFrame:
    """Pairs the local search examines per bucket pair and their share of the collection's total."""
    n = F.col("n_hi") + F.col("n_lo")
    w = pairs.select("collection", "bucket_hi", "bucket_lo", n.alias("n")).withColumn(
        "n_pairs", (F.col("n") * (F.col("n") - 1) / 2).cast("bigint")
    )
    totals = w.groupBy("collection").agg(F.sum("n_pairs").alias("_total"))
    return w.join(totals, "collection").select(
        "collection", "bucket_hi", "bucket_lo", "n", "n_pairs",
        (F.col("n_pairs") / F.col("_total")).cast("double").alias("share"),
    )


def rank_pairs(pairs: DataFrame, k, group_cols=("collection",)) -> DataFrame:
    """Rank pairs per group by ``(dist_sq, id_a, id_b)`` and keep the first ``k``
    (an int, a column name, or None for no limit). With a limit, the pairs are
    cut to ``k`` per salt in parallel before the per-group ranking, so a group's
    candidates do not all meet in one task."""
    if k is None:
        w = Window.partitionBy(*group_cols).orderBy("dist_sq", "id_a", "id_b")
        return pairs.withColumn("rank", F.row_number().over(w).cast("int"))
    limit = F.col(k) if isinstance(k, str) else F.lit(k)
    return pairsearch.top_pairs(pairs, list(group_cols), limit).withColumn("rank", F.col("rank").cast("int"))


def stage_counts(current: DataFrame, bucketed: DataFrame, pairs: DataFrame, merged: DataFrame,
                 local: DataFrame) -> DataFrame:
    """Records, buckets, bucket pairs, merged rows and local results per collection."""
    recs = current.groupBy("collection").agg(F.count(F.lit(1)).alias("n_records"))
    bks = bucketed.groupBy("collection").agg(F.count_distinct("bucket").alias("n_buckets"))
    prs = pairs.groupBy("collection").agg(F.count(F.lit(1)).alias("n_bucket_pairs"))
    mrg = merged.groupBy("collection").agg(F.count(F.lit(1)).alias("n_merged_rows"))
    loc = local.groupBy("collection").agg(F.count(F.lit(1)).alias("n_local_results"))
    out = recs.join(bks, "collection", "left").join(prs, "collection", "left").join(mrg, "collection", "left").join(
        loc, "collection", "left"
    )
    return out.select(
        "collection",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["n_records", "n_buckets", "n_bucket_pairs", "n_merged_rows", "n_local_results"]],
    )


def bucket_layout_counts(bucketed: DataFrame) -> DataFrame:
    """Per collection: points, distinct buckets B, bucket pairs B(B-1)/2 and merged rows n(B-1)."""
    g = bucketed.groupBy("collection").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("bucket").alias("b")
    )
    return g.select(
        "collection",
        F.col("n").cast("bigint").alias("n_records"),
        F.col("b").cast("bigint").alias("n_buckets"),
        (F.col("b") * (F.col("b") - 1) / 2).cast("bigint").alias("n_bucket_pairs"),
        (F.col("n") * (F.col("b") - 1)).cast("bigint").alias("n_merged_rows"),
    )


def balance_buckets(bucketed: DataFrame, most: int, id_col: str = "point_id") -> DataFrame:
    """``bucketed`` with ``part`` and ``n_points``, the size of that part, so that no two
    parts hold more than ``most`` points together.

    A bucket of at most half of ``most`` is one part, a larger one is cut into as few as
    possible, of equal size. Points are numbered through without ordering a whole bucket:
    a hash deals them to small cells, the cells before a point's own are counted, and only
    the points of one cell are ordered. Only ids are sorted for that; the first and last id
    of a part in a cell then tell which part a point belongs to. Ids must be unique."""
    if most < 2:
        raise ValueError("two buckets hold at least two points together")
    keys, half = ["collection", "bucket"], most // 2
    bucketed = cut_lineage(bucketed)  # read for the sizes, the cells, their order and the result
    sizes = cut_lineage(bucket_counts(bucketed).withColumn("_parts", F.expr(f"(n + {half - 1}) div {half}")))
    dealt = bucketed.join(broadcast_if_small(sizes), keys).withColumn("_cell", F.pmod(F.xxhash64(id_col), F.col("_parts")))
    cells = dealt.groupBy(*keys, "n", "_parts", "_cell").agg(F.count(F.lit(1)).alias("_in_cell"))
    so_far = F.sum("_in_cell").over(Window.partitionBy(*keys).orderBy("_cell"))
    cells = cells.withColumn("_before", so_far - F.col("_in_cell"))
    in_cell = F.row_number().over(Window.partitionBy(*keys, "_cell").orderBy(id_col))
    numbered = dealt.select(*keys, "_cell", id_col).withColumn("_at", in_cell - 1).join(cells, [*keys, "_cell"])
    start = lambda part: f"(({part}) * n + _parts - 1) div _parts"
    numbered = numbered.withColumn("part", F.expr("((_before + _at) * _parts) div n").cast("int")).withColumn(
        "n_points", F.expr(f"{start('part + 1')} - {start('part')}").cast("bigint"))
    id_ = F.struct(id_col)  # so that a null id is compared as the smallest one
    ends = cut_lineage(numbered.groupBy(*keys, "_cell", "part", "n_points").agg(F.min(id_).alias("_first"), F.max(id_).alias("_last")))
    placed = dealt.join(broadcast_if_small(ends), [*keys, "_cell"]).where(id_.between(F.col("_first"), F.col("_last")))
    return placed.select(*bucketed.columns, "part", "n_points")


def closest_pairs_of_parts(parts: DataFrame, k: str, id_col: str = "point_id") -> DataFrame:
    """The closest pairs of every collection, found by a local search in each pair of
    parts. ``parts`` has ``collection, bucket, part, vec`` and each collection's ``k``."""
    counts = parts.groupBy("collection", "bucket").agg((F.max("part") + 1).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("collection").orderBy("bucket")) - F.col("_n")
    numbered = parts.join(broadcast_if_small(counts.withColumn("_first", before)), ["collection", "bucket"])
    numbered = numbered.withColumn("_block", F.col("_first") + F.col("part"))
    return pairsearch.closest_pairs_of_blocks(numbered, "_block", k, ["collection"], id_col)
