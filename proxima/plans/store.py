"""Jobs over the point store: current state, rejects, summaries and pair searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proxima.functions.grammar import collection_of_file, text_id
from proxima.operators import pairsearch, stats, store
from proxima.operators.boundedneighbors import bounded_neighbors, nearest_neighbors
from proxima.operators.boundedsearch import bounded_closest_pairs
from proxima.operators.components import connected_components
from proxima.operators.sizing import broadcast_if_small
from proxima.session import cut_lineage, refuse_existing, shared_dir
from proxima.sources.clustered import write_clustered, find_near
from proxima.sources.tables import Tables, publish
from proxima.sources.text import read_point_text, write_point_text


def _current(t: Tables) -> DataFrame:
    return store.current_points(t.points, t.collections)


def with_top_k(points: DataFrame, collections: DataFrame) -> DataFrame:
    ks = broadcast_if_small(collections.select(F.col("name").alias("collection"), "top_k"))
    return points.join(ks, "collection")


def current_points(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Latest valid version of every point of the store.

    Writes the current point table (``out_dir/points``) and the quarantined
    invalid versions with their reason (``out_dir/rejects``) to ``out_dir``, a
    new folder (by default under the shared checkpoint directory), and returns
    the written point table."""
    t = Tables(spark, base)
    target = out_dir or shared_dir(spark, "current-points")
    return publish({"points": _current(t), "rejects": store.point_rejects(t.points, t.collections)},
                   target)["points"]


def point_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Invalid point versions with the first failing check."""
    t = Tables(spark, base)
    return store.point_rejects(t.points, t.collections)


def point_store_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows, versions, ids and invalid versions per collection and source."""
    t = Tables(spark, base)
    return store.point_store_summary(t.points, t.collections)


def version_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far each point moved between its last two valid versions."""
    t = Tables(spark, base)
    return store.version_drift(t.points, t.collections)


def coordinate_range_check(spark: SparkSession, base: str) -> DataFrame:
    """Whether each collection's squared distances fit int64 and float64 exactly."""
    t = Tables(spark, base)
    return store.coordinate_range_check(_current(t), t.collections)


def collection_centroids(spark: SparkSession, base: str) -> DataFrame:
    """Mean vector and mean squared distance to it per collection."""
    return store.collection_centroids(_current(Tables(spark, base)))


def dedup_points(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Current points with equal vectors collapsed to their smallest id,
    written as the table ``out_dir/dedup_points`` (a new folder, by default under
    the shared checkpoint directory) and returned from there."""
    target = out_dir or shared_dir(spark, "dedup-points")
    return publish({"dedup_points": store.dedup_points(_current(Tables(spark, base)))}, target)["dedup_points"]


def pair_distances(spark: SparkSession, base: str) -> DataFrame:
    """Distance from every current point to the next point id of its collection."""
    return store.next_point_pairs(_current(Tables(spark, base)))


def points_closest_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Each collection's top_k closest pairs of current points (exact)."""
    t = Tables(spark, base)
    pts = with_top_k(_current(t), t.collections)
    return pairsearch.closest_pairs(pts, "top_k", ["collection"], id_col="point_id")


def distinct_vector_closest_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Each collection's top_k closest pairs of distinct vectors, with copy counts."""
    t = Tables(spark, base)
    reps = store.dedup_points(_current(t)).select(
        "collection", F.col("keep_id").alias("id"), "vec", F.col("n_points").alias("n")
    )
    pts = with_top_k(reps, t.collections)
    pairs = pairsearch.closest_pairs(pts, "top_k", ["collection"], id_col="id")
    na = reps.select("collection", F.col("id").alias("id_a"), F.col("n").alias("n_a"))
    nb = reps.select("collection", F.col("id").alias("id_b"), F.col("n").alias("n_b"))
    return pairs.join(na, ["collection", "id_a"]).join(nb, ["collection", "id_b"]).select(
        "collection", "rank", F.col("id_a").alias("rep_a"), F.col("id_b").alias("rep_b"),
        "dist_sq", "distance", "n_a", "n_b",
    )


#: Radius (squared) of the similarity join job.
RADIUS_MAX_DIST_SQ = 400
#: Squared distance up to which two points count as near copies.
NEAR_COPY_MAX_DIST_SQ = 2


def pairs_within_radius(spark: SparkSession, base: str, max_dist_sq: int = RADIUS_MAX_DIST_SQ) -> DataFrame:
    """Similarity join: all pairs of current points of a collection within the radius."""
    cur = _current(Tables(spark, base))
    return pairsearch.pairs_within(cur, max_dist_sq, ["collection"], id_col="point_id")


def closest_pairs_high_recall(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Each collection's top_k closest pairs without comparing all points. No pair is
    missed. Written as ``out_dir/pairs``, beside ``out_dir/work``: how many pairs were
    compared and how many exist. ``out_dir`` is a new folder, by default under the shared
    checkpoint directory."""
    t = Tables(spark, base)
    points = with_top_k(store.current_points(t.points, t.collections, with_source=False), t.collections)
    pairs, work = bounded_closest_pairs(points, "top_k")
    return publish({"pairs": pairs, "work": work}, out_dir or shared_dir(spark, "closest-pairs"))["pairs"]


#: Points of each collection that the lookup job looks around, and how far (squared).
LOOKUP_POINTS, LOOKUP_MAX_DIST_SQ = 10, 10_000


def point_store_lookup(spark: SparkSession, base: str, ids: DataFrame | None = None,
                       max_dist_sq: int = LOOKUP_MAX_DIST_SQ, out_dir: str | None = None) -> DataFrame:
    """Write the current points so that near ones share files (``out_dir/store``, by
    default under the shared checkpoint directory), and find everything near the points
    ``ids`` (``point_id``; by default the first ones of every collection) in few of these
    files. The rows are written as ``out_dir/near``, beside ``out_dir/report``: how many
    files were read and how many exist."""
    t = Tables(spark, base)
    target = out_dir or shared_dir(spark, "lookup")
    write_clustered(store.current_points(t.points, t.collections), f"{target}/store")
    if ids is None:
        stored = spark.read.parquet(f"{target}/store/points").select("collection", "point_id")
        first = Window.partitionBy("collection").orderBy("point_id")
        ids = stored.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= LOOKUP_POINTS)
    near, report = find_near(spark, f"{target}/store", ids, max_dist_sq)
    return publish({"near": near, "report": report}, target)["near"]


def near_copy_pairs(spark: SparkSession, base: str) -> DataFrame:
    """All pairs of exact or near copies (dist_sq at most 2) within a collection."""
    cur = _current(Tables(spark, base))
    return pairsearch.near_copies(cur, NEAR_COPY_MAX_DIST_SQ, ["collection"], id_col="point_id").drop("distance")


def near_copy_groups(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every current point with the group of near copies it belongs to, over any
    number of steps, named by the group's smallest point id.

    The points that name a group are the ones to keep. They are written as the table
    ``out_dir/points`` and the groups as ``out_dir/groups``; ``out_dir`` is a new folder,
    by default under the shared checkpoint directory. Equal vectors are linked
    through their smallest id, so many copies of one vector make no pairs."""
    cur = cut_lineage(_current(Tables(spark, base)))
    distinct = cut_lineage(cur.groupBy("collection", "vec").agg(
        F.min("point_id").alias("id"), F.count(F.lit(1)).alias("n")))
    links = pairsearch.near_copies(distinct, NEAR_COPY_MAX_DIST_SQ, ["collection"])
    roots = connected_components(links.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")))
    grouped = distinct.join(roots, distinct["id"] == roots["node"], "left").withColumn("group_id", F.coalesce("root", "id"))
    sizes = grouped.groupBy("group_id").agg(F.sum("n").alias("n_points"))
    groups = cur.select("point_id", "collection", "vec").join(grouped.select("collection", "vec", "group_id"), ["collection", "vec"])
    groups = groups.join(sizes, "group_id").select("point_id", "collection", "group_id", "n_points")
    kept = cur.join(grouped.where("id = group_id").select("id"), F.col("point_id") == F.col("id"), "left_semi")
    return publish({"groups": groups, "points": kept}, out_dir or shared_dir(spark, "near-copy-groups"))["groups"]


def point_text_export(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the current points as ``id#v1 v2 ... vd`` text files below
    ``out_dir/incoming/<collection>``, so that the text jobs can run on them, and return
    the lines read back. ``out_dir`` must not exist yet."""
    t = Tables(spark, base)
    target = out_dir or shared_dir(spark, "point-text")
    refuse_existing(spark, target)
    # Written by collection first, so that each collection's export reads its own points.
    current, by_collection = store.current_points(t.points, t.collections, with_source=False), shared_dir(spark, "points")
    current.select("collection", "point_id", "vec").write.partitionBy("collection").parquet(by_collection)
    points = spark.read.schema("point_id long, vec array<int>, collection string").parquet(by_collection)
    for row in t.collections.select("name").distinct().collect():
        write_point_text(points.where(F.col("collection") == row["name"]), f"{target}/incoming/{row['name']}", "point_id")
    lines = read_point_text(spark, target)
    return lines.select(text_id("value").cast("long").alias("point_id"),
                        collection_of_file("file_name").alias("collection"), "value")


def knn_per_point(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Every current point's k nearest other points of its collection."""
    cur = _current(Tables(spark, base))
    nn = nearest_neighbors(cur, k)
    return nn.select("point_id", "rank", "neighbor_id", "dist_sq")


def nearest_neighbor_per_point(spark: SparkSession, base: str) -> DataFrame:
    """Every current point's closest other point of its collection."""
    cur = _current(Tables(spark, base))
    nn = nearest_neighbors(cur, 1)
    return nn.select("point_id", "collection", "neighbor_id", "dist_sq",
                     F.sqrt(F.col("dist_sq").cast("double")).alias("distance"))


def neighbor_search_work(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """How many pairs the search for every point's k nearest neighbours compares per
    collection, beside those of a search that skips nothing. Tells whether a collection's
    points lie in clusters that let the search skip."""
    return bounded_neighbors(_current(Tables(spark, base)), k).work


def approx_pair_distance_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Share of pairs per bin floor(log2(dist_sq + 1)), bins 0 to 63, per collection, each
    within 0.01, estimated from a fixed number of pairs drawn at random."""
    return stats.distance_shares(_current(Tables(spark, base)))


# Brute-force statements of the same results, for DuckDB over views named after the tables.

ANNOTATED_VERSIONS_SQL = """
SELECT p.*, c.dim,
       CASE WHEN p.vec IS NULL THEN NULL ELSE len(p.vec) END::INT AS length,
       CASE WHEN c.name IS NULL THEN 'unknown_collection'
            WHEN p.vec IS NULL THEN 'null_vector'
            WHEN len(list_filter(p.vec, lambda x: x IS NULL)) > 0 THEN 'null_coordinate'
            WHEN len(p.vec) <> c.dim THEN 'wrong_length' END AS reason
FROM points p LEFT JOIN collections c ON p.collection = c.name
"""

CURRENT_POINTS_SQL = f"""
WITH a AS ({ANNOTATED_VERSIONS_SQL}),
nv AS (SELECT point_id, count(DISTINCT ingested_at) AS n_versions FROM a GROUP BY point_id),
best AS (
  SELECT point_id, collection, vec, ingested_at, source,
         row_number() OVER (PARTITION BY point_id ORDER BY ingested_at DESC) AS r
  FROM a WHERE reason IS NULL)
SELECT b.point_id, b.collection, b.vec, b.ingested_at, b.source, nv.n_versions
FROM best b JOIN nv USING (point_id) WHERE b.r = 1
"""

POINT_REJECTS_SQL = f"""
SELECT DISTINCT point_id, ingested_at, collection, reason, dim, length
FROM ({ANNOTATED_VERSIONS_SQL}) WHERE reason IS NOT NULL
"""

POINT_STORE_SUMMARY_SQL = f"""
WITH a AS ({ANNOTATED_VERSIONS_SQL})
SELECT collection, source, count(*) AS n_rows,
       count(DISTINCT (point_id, ingested_at)) AS n_distinct_rows,
       count(DISTINCT point_id) AS n_ids,
       count(DISTINCT CASE WHEN reason IS NOT NULL THEN (point_id, ingested_at) END) AS n_invalid,
       min(ingested_at) AS min_at, max(ingested_at) AS max_at
FROM a GROUP BY collection, source
"""

SQUARED_DISTANCE_SQL = "list_sum(list_transform(list_zip({a}, {b}), lambda t: (t[1]::BIGINT - t[2]::BIGINT) * (t[1]::BIGINT - t[2]::BIGINT)))::BIGINT"


def sq_sql(a: str, b: str) -> str:
    return SQUARED_DISTANCE_SQL.format(a=a, b=b)


CLOSEST_PAIRS_SQL = f"""
WITH cur AS ({CURRENT_POINTS_SQL}),
pairs AS (
  SELECT x.collection, x.point_id AS id_a, y.point_id AS id_b, {sq_sql('x.vec', 'y.vec')} AS dist_sq
  FROM cur x JOIN cur y ON x.collection = y.collection AND x.point_id < y.point_id),
ranked AS (
  SELECT p.*, row_number() OVER (PARTITION BY p.collection ORDER BY dist_sq, id_a, id_b) AS rank
  FROM pairs p)
SELECT r.collection, r.rank::INT AS rank, r.id_a, r.id_b, r.dist_sq, sqrt(r.dist_sq::DOUBLE) AS distance
FROM ranked r JOIN collections c ON c.name = r.collection WHERE r.rank <= c.top_k
"""

VERSION_DRIFT_SQL = f"""
WITH a AS ({ANNOTATED_VERSIONS_SQL}),
v AS (SELECT DISTINCT point_id, collection, vec, ingested_at FROM a WHERE reason IS NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY ingested_at DESC) AS rn,
             lead(vec) OVER (PARTITION BY point_id ORDER BY ingested_at DESC) AS prev_vec,
             lead(ingested_at) OVER (PARTITION BY point_id ORDER BY ingested_at DESC) AS prev_at FROM v)
SELECT point_id, collection, prev_at, ingested_at AS last_at, {sq_sql('prev_vec', 'vec')} AS dist_sq,
       sqrt({sq_sql('prev_vec', 'vec')}::DOUBLE) AS distance,
       len(list_filter(list_zip(prev_vec, vec), lambda t: t[1] <> t[2]))::INT AS n_changed
FROM r WHERE rn = 1 AND prev_at IS NOT NULL AND len(vec) = len(prev_vec)
"""

COORDINATE_RANGE_CHECK_SQL = f"""
WITH cur AS ({CURRENT_POINTS_SQL}),
g AS (SELECT collection, count(*) AS n_points,
             max(list_max(list_transform(vec, lambda x: abs(x::BIGINT)))) AS max_abs FROM cur GROUP BY collection)
SELECT g.collection, g.n_points, c.dim, g.max_abs,
       (4::HUGEINT * c.dim * g.max_abs * g.max_abs)::DECIMAL(38,0) AS bound,
       4::HUGEINT * c.dim * g.max_abs * g.max_abs < 9223372036854775808::HUGEINT AS safe_int64,
       4::HUGEINT * c.dim * g.max_abs * g.max_abs < 9007199254740992::HUGEINT AS safe_double
FROM g LEFT JOIN collections c ON c.name = g.collection
"""

PAIR_DISTANCES_SQL = f"""
WITH cur AS ({CURRENT_POINTS_SQL}),
n AS (SELECT collection, point_id AS id_a, vec AS va,
             lead(point_id) OVER (PARTITION BY collection ORDER BY point_id) AS id_b,
             lead(vec) OVER (PARTITION BY collection ORDER BY point_id) AS vb FROM cur)
SELECT collection, id_a, id_b, {sq_sql('va', 'vb')} AS dist_sq, sqrt({sq_sql('va', 'vb')}::DOUBLE) AS distance
FROM n WHERE id_b IS NOT NULL
"""

DEDUP_POINTS_SQL = f"""
WITH cur AS ({CURRENT_POINTS_SQL})
SELECT collection, min(point_id) AS keep_id, vec, count(*) AS n_points,
       list_sort(list(point_id))[2:] AS dup_ids
FROM cur GROUP BY collection, vec
"""

NEAREST_NEIGHBOR_SQL = f"""
WITH cur AS ({CURRENT_POINTS_SQL}),
p AS (SELECT x.point_id, x.collection, y.point_id AS neighbor_id, {sq_sql('x.vec', 'y.vec')} AS dist_sq
      FROM cur x JOIN cur y ON x.collection = y.collection AND x.point_id <> y.point_id),
r AS (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY dist_sq, neighbor_id) AS rn FROM p)
SELECT point_id, collection, neighbor_id, dist_sq, sqrt(dist_sq::DOUBLE) AS distance FROM r WHERE rn = 1
"""

KNN_PER_POINT_SQL = f"""
WITH cur AS ({CURRENT_POINTS_SQL}),
p AS (SELECT x.point_id, y.point_id AS neighbor_id, {sq_sql('x.vec', 'y.vec')} AS dist_sq
      FROM cur x JOIN cur y ON x.collection = y.collection AND x.point_id <> y.point_id),
r AS (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY dist_sq, neighbor_id) AS rank FROM p)
SELECT point_id, rank::INT AS rank, neighbor_id, dist_sq FROM r WHERE rank <= 5
"""


def within_sql(max_dist_sq: int) -> str:
    return f"""
WITH cur AS ({CURRENT_POINTS_SQL}),
p AS (SELECT x.collection, x.point_id AS id_a, y.point_id AS id_b, {sq_sql('x.vec', 'y.vec')} AS dist_sq
      FROM cur x JOIN cur y ON x.collection = y.collection AND x.point_id < y.point_id)
SELECT collection, id_a, id_b, dist_sq, sqrt(dist_sq::DOUBLE) AS distance FROM p WHERE dist_sq <= {int(max_dist_sq)}
"""


PAIRS_WITHIN_RADIUS_SQL = within_sql(RADIUS_MAX_DIST_SQ)
NEAR_COPY_PAIRS_SQL = f"SELECT collection, id_a, id_b, dist_sq FROM ({within_sql(NEAR_COPY_MAX_DIST_SQ)})"

POINT_TEXT_EXPORT_SQL = f"""
SELECT point_id, collection, point_id || '#' || array_to_string(vec, ' ') AS value FROM ({CURRENT_POINTS_SQL})
"""

NEAR_COPY_GROUPS_SQL = f"""
WITH RECURSIVE cur AS MATERIALIZED ({CURRENT_POINTS_SQL}),
pairs AS MATERIALIZED ({NEAR_COPY_PAIRS_SQL}),
links AS (SELECT id_a AS a, id_b AS b FROM pairs UNION ALL SELECT id_b, id_a FROM pairs),
reached AS (SELECT point_id, point_id AS other FROM cur
            UNION SELECT r.point_id, l.b FROM reached r JOIN links l ON l.a = r.other)
SELECT point_id, any_value(collection) AS collection, min(other) AS group_id, count(*) AS n_points
FROM reached JOIN cur USING (point_id) GROUP BY point_id
"""

POINT_STORE_LOOKUP_SQL = f"""
WITH cur AS MATERIALIZED ({CURRENT_POINTS_SQL}),
given AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY collection ORDER BY point_id) AS r FROM cur) WHERE r <= {LOOKUP_POINTS}),
p AS (SELECT g.point_id AS given_id, c.point_id, c.collection, {sq_sql('g.vec', 'c.vec')} AS dist_sq
      FROM given g JOIN cur c ON g.collection = c.collection AND g.point_id <> c.point_id)
SELECT *, sqrt(dist_sq::DOUBLE) AS distance FROM p WHERE dist_sq <= {LOOKUP_MAX_DIST_SQ}
"""
