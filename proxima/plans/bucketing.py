"""Jobs of the bucketed layout: signatures, bucket ids, bucket pairs, local
searches and their reductions, and the quality of the hash."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxima.operators import buckets, pairsearch
from proxima.operators.store import current_points
from proxima.plans.embeddings import embedding_points
from proxima.plans.store import sq_sql, with_top_k, CURRENT_POINTS_SQL
from proxima.session import cut_lineage, shared_dir
from proxima.sources.tables import Tables, publish


def _current(t: Tables) -> DataFrame:
    return current_points(t.points, t.collections, with_source=False).select("point_id", "collection", "vec")


def full_buckets(t: Tables, keep_signature: bool = False) -> DataFrame:
    """Current points with their full-projection bucket under the collection's modulus."""
    models = buckets.projection_models(t.projections, t.collections, "full")
    return buckets.assign_buckets(_current(t), models, keep_signature=keep_signature)


def coarse_buckets(t: Tables) -> DataFrame:
    """Current points with their coarse bucket (coarse projections, modulus 7)."""
    models = buckets.projection_models(t.projections, t.collections, "coarse")
    return buckets.assign_buckets(_current(t), models, modulus=buckets.COARSE_MODULUS)


def lsh_signatures(spark: SparkSession, base: str) -> DataFrame:
    """Each current point's signature under its collection's full projection set."""
    t = Tables(spark, base)
    models = buckets.projection_models(t.projections, t.collections, "full")
    return buckets.lsh_signatures(_current(t), models).select("point_id", "collection", "sig")


def bucket_ids(spark: SparkSession, base: str) -> DataFrame:
    """Each current point's signed bucket id under the full hash."""
    return full_buckets(Tables(spark, base)).select("point_id", "collection", "bucket")


def bucket_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Size and sorted members of every non-empty full-hash bucket."""
    return buckets.bucket_sizes(full_buckets(Tables(spark, base)))


def bucket_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Every unordered pair of different non-empty coarse buckets per collection."""
    return buckets.bucket_pairs(coarse_buckets(Tables(spark, base)))


def merged_bucket_pairs(spark: SparkSession, base: str) -> DataFrame:
    """The points of both buckets of every coarse bucket pair."""
    m = buckets.merged_bucket_pairs(coarse_buckets(Tables(spark, base)))
    return m.select("collection", "bucket_hi", "bucket_lo", "point_id", "side")


def _local(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    # The bucketed points feed the bucket counts, the merge and the per-collection
    # checks; they are written once to the shared checkpoint folder so that the
    # current-state window and the signatures run once, not once per consumer.
    bucketed = cut_lineage(coarse_buckets(t))
    pairs = buckets.bucket_pairs(bucketed)
    merged = buckets.merged_bucket_pairs(bucketed.drop("vec"), pairs)
    local = buckets.local_closest_pairs(with_top_k(bucketed, t.collections), pairs, "top_k")
    return bucketed, pairs, merged, local


def local_closest_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Top_k closest pairs within every coarse bucket pair."""
    return _local(Tables(spark, base))[3]


def distinct_local_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Local results with repeated point pairs removed."""
    return buckets.distinct_local_pairs(_local(Tables(spark, base))[3])


def best_pair_per_bucket_pair(spark: SparkSession, base: str) -> DataFrame:
    """Each coarse bucket pair scored by its closest point pair."""
    return buckets.best_pair_per_bucket_pair(_local(Tables(spark, base))[3])


def ranked_bucket_pair_scores(spark: SparkSession, base: str) -> DataFrame:
    """Per-bucket-pair scores ranked by ascending distance, no limit."""
    return buckets.ranked_bucket_pair_scores(buckets.best_pair_per_bucket_pair(_local(Tables(spark, base))[3]))


#: Points that two balanced buckets hold together at most.
PAIR_POINTS = 400


def balanced_buckets(spark: SparkSession, base: str, most: int = PAIR_POINTS, out_dir: str | None = None) -> DataFrame:
    """Every current point with its part of a coarse bucket, cut so that no pair of parts
    holds more than ``most`` points. The closest pairs found by searching all pairs of
    parts are written as ``out_dir/closest_pairs`` beside the returned ``out_dir/buckets``
    (a new folder, by default under the shared checkpoint directory)."""
    t = Tables(spark, base)
    parts = cut_lineage(buckets.balance_buckets(coarse_buckets(t), most))
    pairs = buckets.closest_pairs_of_parts(with_top_k(parts, t.collections), "top_k")
    layout = parts.select("point_id", "collection", F.col("bucket").alias("coarse_bucket"), "part", "n_points")
    return publish({"closest_pairs": pairs, "buckets": layout}, out_dir or shared_dir(spark, "balanced-buckets"))["buckets"]


def stage_counts(spark: SparkSession, base: str) -> DataFrame:
    """Records, coarse buckets, bucket pairs, merged rows and local results per collection."""
    t = Tables(spark, base)
    bucketed, pairs, merged, local = _local(t)
    return buckets.stage_counts(_current(t), bucketed, pairs, merged, local)


def bucket_pair_work(spark: SparkSession, base: str) -> DataFrame:
    """Local-search work per coarse bucket pair and its share of the collection's total."""
    return buckets.bucket_pair_work(buckets.bucket_pairs(coarse_buckets(Tables(spark, base))))


def bucketed_closest_pairs(spark: SparkSession, base: str) -> DataFrame:
    """The closest-pairs job through coarse buckets: local searches per bucket
    pair, duplicates removed, then a global ranking. A collection with a single
    coarse bucket has no bucket pairs and is searched directly. The result equals
    the direct search exactly."""
    t = Tables(spark, base)
    bucketed, _, _, local = _local(t)
    found = buckets.distinct_local_pairs(local).select("collection", "id_a", "id_b", "dist_sq")
    n_buckets = bucketed.groupBy("collection").agg(F.count_distinct("bucket").alias("_b"))
    lone = bucketed.join(n_buckets.where(F.col("_b") == 1).select("collection"), "collection", "left_semi")
    direct = pairsearch.closest_pairs(with_top_k(lone, t.collections), "top_k", ["collection"], id_col="point_id")
    allp = found.unionByName(direct.select("collection", "id_a", "id_b", "dist_sq"))
    ranked = buckets.rank_pairs(with_top_k(allp, t.collections), "top_k")
    return ranked.select("collection", "rank", "id_a", "id_b", "dist_sq",
                         F.sqrt(F.col("dist_sq").cast("double")).alias("distance"))


def approx_closest_pairs_lsh(spark: SparkSession, base: str) -> DataFrame:
    """Approximate top_k closest pairs per collection, searching only pairs that
    share a full-hash bucket.

    Different signatures can fold to the same bucket by chance, and such pairs are
    mostly far apart. So the result holds pairs with equal signatures and, since a
    close pair may differ in one entry, the closest pair of all buckets."""
    t = Tables(spark, base)
    # Written once: each search reads the points twice (group sizes, then the
    # points), and most groups are tiny, so they take the join path.
    b = cut_lineage(with_top_k(full_buckets(t, keep_signature=True), t.collections))
    search = lambda k, group: pairsearch.closest_pairs(
        b, k, ["collection", group], id_col="point_id", small_group_points=pairsearch.SMALL_GROUP_POINTS
    ).select("collection", "id_a", "id_b", "dist_sq")
    closest = search(1, "bucket").groupBy("collection").agg(F.min(F.struct("dist_sq", "id_a", "id_b")).alias("p"))
    found = search("top_k", "signature").union(closest.select("collection", "p.id_a", "p.id_b", "p.dist_sq")).distinct()
    ranked = buckets.rank_pairs(with_top_k(found, t.collections), "top_k")
    return ranked.select("collection", "rank", "id_a", "id_b", "dist_sq",
                         F.sqrt(F.col("dist_sq").cast("double")).alias("distance"))


def _layout_summary(bucketed: DataFrame, keys: list[str]) -> DataFrame:
    sizes = bucketed.groupBy(*keys, "bucket").agg(F.count(F.lit(1)).alias("_n"))
    return sizes.groupBy(*keys).agg(
        F.sum("_n").cast("bigint").alias("n_points"),
        F.count(F.lit(1)).cast("bigint").alias("n_buckets"),
        (F.count(F.lit(1)) * (F.count(F.lit(1)) - 1) / 2).cast("bigint").alias("n_bucket_pairs"),
        F.max("_n").cast("bigint").alias("largest"),
        F.sum(F.col("_n") * (F.col("_n") - 1) / 2).cast("bigint").alias("_same_pairs"),
    )


def bucket_skew_report(spark: SparkSession, base: str) -> DataFrame:
    """How evenly each hash spreads a collection's current points over buckets.

    One row per collection and projection set (``full`` under the collection's
    modulus, ``coarse`` under the coarse modulus): points, non-empty buckets,
    the largest bucket's size and share of the points, and the blocks and tiles
    the exact pair search cuts that bucket into before it skips any. A
    bucket holding a large share of a collection is what a bucket-local search
    has to split, so this tells whether the bucketed layout divides the work."""
    t = Tables(spark, base)
    out = []
    for proj_set, bucketed in (("full", full_buckets(t)), ("coarse", coarse_buckets(t))):
        sizes = bucketed.groupBy("collection", "bucket").agg(F.count(F.lit(1)).alias("_n"))
        g = sizes.groupBy("collection").agg(
            F.sum("_n").cast("bigint").alias("n_points"),
            F.count(F.lit(1)).cast("bigint").alias("n_buckets"),
            F.max("_n").cast("bigint").alias("largest"),
        )
        blocks = pairsearch.blocks_per_group(F.col("largest"))
        out.append(g.select(
            "collection",
            F.lit(proj_set).alias("proj_set"),
            "n_points",
            "n_buckets",
            "largest",
            (F.col("largest") / F.col("n_points")).cast("double").alias("largest_share"),
            blocks.alias("largest_blocks"),
            (blocks.cast("bigint") * (blocks + 1) / 2).cast("bigint").alias("largest_tiles"),
        ))
    return out[0].unionByName(out[1])


#: Collection whose projections hash the quantised embeddings.
EMBEDDING_COLLECTION = "emb64"


def embedding_bucket_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bucket layout of the quantised embeddings under the 64-dimensional projections."""
    t = Tables(spark, base)
    pts = embedding_points(t.embeddings).select(F.lit(EMBEDDING_COLLECTION).alias("collection"), "id", "vec")
    out = []
    for proj_set, modulus in (("full", None), ("coarse", buckets.COARSE_MODULUS)):
        models = buckets.projection_models(t.projections, t.collections, proj_set)
        b = buckets.assign_buckets(pts, models, modulus=modulus).withColumn("proj_set", F.lit(proj_set))
        out.append(_layout_summary(b, ["proj_set"]).drop("_same_pairs"))
    return out[0].unionByName(out[1])


def lsh_recall(spark: SparkSession, base: str) -> DataFrame:
    """Share of the exact closest pairs that share a bucket, per collection and projection set,
    and the share of all pairs that do."""
    from proxima.plans.store import points_closest_pairs

    t = Tables(spark, base)
    truth = points_closest_pairs(spark, base).select("collection", "id_a", "id_b")
    out = []
    for proj_set, bucketed in (("full", full_buckets(t)), ("coarse", coarse_buckets(t))):
        b = bucketed.select("collection", "point_id", "bucket")
        ba = b.select("collection", F.col("point_id").alias("id_a"), F.col("bucket").alias("_ba"))
        bb = b.select("collection", F.col("point_id").alias("id_b"), F.col("bucket").alias("_bb"))
        hits = truth.join(ba, ["collection", "id_a"]).join(bb, ["collection", "id_b"]).groupBy("collection").agg(
            F.count(F.lit(1)).alias("n_true"), F.sum((F.col("_ba") == F.col("_bb")).cast("int")).alias("n_same")
        )
        lay = _layout_summary(b, ["collection"])
        j = hits.join(lay, "collection")
        out.append(j.select(
            "collection",
            F.lit(proj_set).alias("proj_set"),
            F.col("n_true").cast("bigint").alias("n_true"),
            F.col("n_same").cast("bigint").alias("n_same"),
            (F.col("n_same") / F.col("n_true")).cast("double").alias("recall"),
            (F.col("_same_pairs") / (F.col("n_points") * (F.col("n_points") - 1) / 2)).cast("double").alias(
                "same_bucket_share"),
        ))
    return out[0].unionByName(out[1])


def signature_sql(proj_set: str) -> str:
    return f"""
WITH cur AS ({CURRENT_POINTS_SQL}),
pr AS (SELECT c.name AS collection, p.* FROM projections p JOIN collections c USING (collection_id)
       WHERE p.proj_set = '{proj_set}'),
e AS (SELECT cur.point_id, cur.collection, pr.hash_no,
             greatest(least(trunc((list_dot_product(pr.direction, cur.vec::DOUBLE[]) + pr.offset) / pr.width),
                            2147483647), -2147483648)::INT AS s
      FROM cur JOIN pr ON cur.collection = pr.collection)
SELECT point_id, collection, list(s ORDER BY hash_no) AS sig FROM e GROUP BY point_id, collection
"""


def fold_sql(sig: str) -> str:
    text = f"list_aggr(list_transform({sig}, lambda x: x::VARCHAR), 'string_agg', '')"
    h = (f"list_reduce(list_transform(string_split({text}, ''), lambda c: ascii(c)::BIGINT), "
         f"lambda h, c: (h * 32 + c) % 4294967296, 0::BIGINT)")
    return f"((({h}) + 2147483648) % 4294967296 - 2147483648)"


LSH_SIGNATURES_SQL = signature_sql("full")

BUCKET_IDS_SQL = f"""
SELECT s.point_id, s.collection, ({fold_sql('s.sig')} % c.bucket_modulus)::INT AS bucket
FROM ({signature_sql('full')}) s JOIN collections c ON c.name = s.collection
"""

BUCKET_SIZES_SQL = f"""
SELECT collection, bucket, count(*) AS n_points, list_sort(list(point_id)) AS member_ids
FROM ({BUCKET_IDS_SQL}) GROUP BY collection, bucket
"""

COARSE_BUCKETS_SQL = f"""
SELECT s.point_id, s.collection, cur.vec, ({fold_sql('s.sig')} % 7)::INT AS bucket
FROM ({signature_sql('coarse')}) s JOIN ({CURRENT_POINTS_SQL}) cur USING (point_id)
"""

BUCKET_PAIRS_SQL = f"""
WITH b AS (SELECT collection, bucket, count(*) AS n FROM ({COARSE_BUCKETS_SQL}) GROUP BY collection, bucket)
SELECT h.collection, h.bucket AS bucket_hi, l.bucket AS bucket_lo, h.n AS n_hi, l.n AS n_lo
FROM b h JOIN b l ON h.collection = l.collection AND h.bucket > l.bucket
"""

MERGED_BUCKET_PAIRS_SQL = f"""
WITH cb AS ({COARSE_BUCKETS_SQL}), bp AS ({BUCKET_PAIRS_SQL})
SELECT bp.collection, bp.bucket_hi, bp.bucket_lo, cb.point_id,
       CASE WHEN cb.bucket = bp.bucket_hi THEN 'hi' ELSE 'lo' END AS side
FROM bp JOIN cb ON cb.collection = bp.collection AND cb.bucket IN (bp.bucket_hi, bp.bucket_lo)
"""

LOCAL_CLOSEST_PAIRS_SQL = f"""
WITH cb AS ({COARSE_BUCKETS_SQL}), bp AS ({BUCKET_PAIRS_SQL}),
m AS (SELECT bp.collection, bp.bucket_hi, bp.bucket_lo, cb.point_id, cb.vec
      FROM bp JOIN cb ON cb.collection = bp.collection AND cb.bucket IN (bp.bucket_hi, bp.bucket_lo)),
p AS (SELECT x.collection, x.bucket_hi, x.bucket_lo, x.point_id AS id_a, y.point_id AS id_b,
             {sq_sql('x.vec', 'y.vec')} AS dist_sq
      FROM m x JOIN m y ON x.collection = y.collection AND x.bucket_hi = y.bucket_hi
                       AND x.bucket_lo = y.bucket_lo AND x.point_id < y.point_id),
r AS (SELECT *, row_number() OVER (PARTITION BY collection, bucket_hi, bucket_lo ORDER BY dist_sq, id_a, id_b) AS rank
      FROM p)
SELECT r.collection, r.bucket_hi, r.bucket_lo, r.rank::INT AS rank, r.id_a, r.id_b, r.dist_sq,
       sqrt(r.dist_sq::DOUBLE) AS distance
FROM r JOIN collections c ON c.name = r.collection WHERE r.rank <= c.top_k
"""

DISTINCT_LOCAL_PAIRS_SQL = f"""
SELECT collection, id_a, id_b, min(dist_sq) AS dist_sq, min(distance) AS distance, count(*) AS n_groups
FROM ({LOCAL_CLOSEST_PAIRS_SQL}) GROUP BY collection, id_a, id_b
"""

BEST_PAIR_PER_BUCKET_PAIR_SQL = f"""
SELECT collection, bucket_hi, bucket_lo, id_a, id_b, dist_sq, distance FROM ({LOCAL_CLOSEST_PAIRS_SQL}) WHERE rank = 1
"""

RANKED_BUCKET_PAIR_SCORES_SQL = f"""
SELECT collection,
       row_number() OVER (PARTITION BY collection ORDER BY dist_sq, id_a, id_b, bucket_hi, bucket_lo) AS rank,
       bucket_hi, bucket_lo, id_a, id_b, dist_sq
FROM ({BEST_PAIR_PER_BUCKET_PAIR_SQL})
"""

BUCKET_PAIR_WORK_SQL = f"""
WITH w AS (SELECT collection, bucket_hi, bucket_lo, n_hi + n_lo AS n,
                  ((n_hi + n_lo) * (n_hi + n_lo - 1) // 2)::BIGINT AS n_pairs FROM ({BUCKET_PAIRS_SQL}))
SELECT collection, bucket_hi, bucket_lo, n, n_pairs, n_pairs / sum(n_pairs) OVER (PARTITION BY collection) AS share
FROM w
"""

STAGE_COUNTS_SQL = f"""
WITH cur AS ({CURRENT_POINTS_SQL}), cb AS ({COARSE_BUCKETS_SQL})
SELECT r.collection, r.n AS n_records, coalesce(b.n, 0) AS n_buckets, coalesce(p.n, 0) AS n_bucket_pairs,
       coalesce(m.n, 0) AS n_merged_rows, coalesce(l.n, 0) AS n_local_results
FROM (SELECT collection, count(*) AS n FROM cur GROUP BY 1) r
LEFT JOIN (SELECT collection, count(DISTINCT bucket) AS n FROM cb GROUP BY 1) b USING (collection)
LEFT JOIN (SELECT collection, count(*) AS n FROM ({BUCKET_PAIRS_SQL}) GROUP BY 1) p USING (collection)
LEFT JOIN (SELECT collection, count(*) AS n FROM ({MERGED_BUCKET_PAIRS_SQL}) GROUP BY 1) m USING (collection)
LEFT JOIN (SELECT collection, count(*) AS n FROM ({LOCAL_CLOSEST_PAIRS_SQL}) GROUP BY 1) l USING (collection)
"""

BUCKET_SKEW_REPORT_SQL = f"""
WITH b AS (
  SELECT collection, 'full' AS proj_set, bucket FROM ({BUCKET_IDS_SQL})
  UNION ALL
  SELECT collection, 'coarse' AS proj_set, bucket FROM ({COARSE_BUCKETS_SQL})),
s AS (SELECT collection, proj_set, bucket, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT collection, proj_set, sum(n)::BIGINT AS n_points, count(*)::BIGINT AS n_buckets,
             max(n)::BIGINT AS largest FROM s GROUP BY ALL)
SELECT collection, proj_set, n_points, n_buckets, largest, largest / n_points AS largest_share,
       greatest(1, ceil(largest / {pairsearch.BLOCK_POINTS}))::INT AS largest_blocks,
       (greatest(1, ceil(largest / {pairsearch.BLOCK_POINTS})) *
        (greatest(1, ceil(largest / {pairsearch.BLOCK_POINTS})) + 1) / 2)::BIGINT AS largest_tiles
FROM g
"""
