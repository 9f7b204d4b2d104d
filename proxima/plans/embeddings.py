"""Jobs over quantised embeddings and over users' daily event counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proxima.functions.vectors import has_null_coordinate, quantise
from proxima.operators import pairsearch
from proxima.operators.boundedneighbors import nearest_neighbors
from proxima.operators.sizing import broadcast_if_small
from proxima.session import cut_lineage
from proxima.sources.tables import Tables

#: Scale applied before rounding embedding coordinates to integers.
EMBEDDING_SCALE = 1000.0
#: Number of days in the events time series.
EVENT_DAYS = 30


def embedding_points(embeddings: DataFrame) -> DataFrame:
    """Embeddings as integer points ``id, vec, label``.

    Rows with a null embedding or null coordinate, or whose length is not the
    most common length (ties to the shorter), are left out. The most common
    length is a one-row aggregate, joined on equality.
    """
    e = embeddings.where(F.col("embedding").isNotNull() & ~has_null_coordinate("embedding"))
    e = e.withColumn("_len", F.size("embedding"))
    lengths = e.groupBy("_len").agg(F.count(F.lit(1)).alias("_c"))
    mode = lengths.agg(F.min_by("_len", F.struct((-F.col("_c")).alias("c"), F.col("_len").alias("l"))).alias("_len"))
    kept = e.join(F.broadcast(mode), "_len")
    return kept.select(F.col("vec_id").alias("id"), quantise("embedding", EMBEDDING_SCALE).alias("vec"), "label")


def embedding_closest_pairs(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k closest pairs of quantised embeddings."""
    pts = embedding_points(Tables(spark, base).embeddings)
    return pairsearch.closest_pairs(pts, k, id_col="id")


def embedding_label_knn(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Predict each labelled embedding's label by majority of its k nearest labelled
    neighbours; ties go to the label of the closer neighbour."""
    pts = embedding_points(Tables(spark, base).embeddings).where(F.col("label").isNotNull())
    nn = nearest_neighbors(pts.select(F.lit("embeddings").alias("collection"), "id", "vec"), k, id_col="id")
    labels = pts.select(F.col("id").alias("neighbor_id"), F.col("label").alias("_nl"))
    votes = nn.join(labels, "neighbor_id").groupBy("point_id", "_nl").agg(
        F.count(F.lit(1)).alias("_votes"), F.min("rank").alias("_first")
    )
    pred = votes.groupBy("point_id").agg(
        F.min_by("_nl", F.struct((-F.col("_votes")).alias("v"), F.col("_first").alias("f"))).alias("predicted")
    )
    own = pts.select(F.col("id").alias("point_id"), "label")
    return own.join(pred, "point_id").select(
        F.col("point_id").alias("vec_id"), "label", "predicted", (F.col("predicted") == F.col("label")).alias("correct")
    )


#: Class centroids that a test point is compared with at a time.
CENTROIDS_PER_BLOCK = 1000


def embedding_centroid_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Nearest-centroid classifier: train on even ids, test on odd ids, accuracy per label."""
    pts = embedding_points(Tables(spark, base).embeddings).where(F.col("label").isNotNull())
    train = pts.where(F.col("id") % 2 == 0)
    test = pts.where(F.col("id") % 2 != 0)
    per_pos = train.select("label", F.posexplode("vec").alias("pos", "x")).groupBy("label", "pos").agg(
        F.avg(F.col("x").cast("double")).alias("m")
    )
    centroids = per_pos.groupBy("label").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "m"))), lambda s: s["m"]).alias("c")
    )
    # Every test point meets every block of centroids, so that no row grows with the labels.
    centroids = cut_lineage(centroids)
    n_blocks = centroids.count() // CENTROIDS_PER_BLOCK + 1
    model = centroids.groupBy(F.pmod(F.xxhash64("label"), F.lit(n_blocks)).alias("_block")).agg(
        F.collect_list(F.struct("label", "c")).alias("_model"))
    copies = test.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    scored = copies.join(broadcast_if_small(model, max_rows=10), "_block").select(
        "id", "label",
        F.array_min(F.transform("_model", lambda m: F.struct(
            F.aggregate(F.zip_with("vec", m["c"], lambda x, y: (x.cast("double") - y) * (x.cast("double") - y)),
                        F.lit(0.0), lambda a, b: a + b).alias("d"),
            m["label"].alias("l"),
        ))).alias("_best"),
    ).groupBy("id", "label").agg(F.min("_best").alias("_best"))
    res = scored.select("label", (F.col("_best.l") == F.col("label")).cast("int").alias("_ok"))
    g = res.groupBy("label").agg(F.count(F.lit(1)).alias("n_test"), F.sum("_ok").alias("n_correct"))
    return g.select(
        "label", F.col("n_test").cast("bigint").alias("n_test"), F.col("n_correct").cast("bigint").alias("n_correct"),
        (F.col("n_correct") / F.col("n_test")).cast("double").alias("accuracy"),
    )


def user_daily_vectors(events: DataFrame, days: int = EVENT_DAYS, idle: bool = False) -> DataFrame:
    """One vector of daily event counts per user over ``days`` days from the date of
    the earliest event; repeated rows all count, rows without user or time are ignored.
    With ``idle``, users whose events all fall outside these days get a zero vector."""
    e = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        "user_id", F.to_date("ts").alias("_d")
    )
    start = e.agg(F.min("_d").alias("_d0")).withColumn("_one", F.lit(1))
    days_in = e.withColumn("_one", F.lit(1)).join(F.broadcast(start), "_one").select(
        "user_id", F.datediff("_d", "_d0").alias("_day")
    ).where((F.col("_day") >= 0) & (F.col("_day") < days))
    counts = days_in.groupBy("user_id", "_day").agg(F.count(F.lit(1)).alias("_n"))
    if idle:
        counts = counts.unionByName(e.select("user_id", F.lit(None).cast("int").alias("_day"), F.lit(None).cast("bigint").alias("_n")).distinct())
    per_user = counts.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.when(F.col("_day").isNotNull(), F.struct("_day", "_n")))).alias("_m"))
    vec = F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda d: F.coalesce(F.element_at("_m", d), F.lit(0)).cast("int"))
    return per_user.select("user_id", vec.alias("vec")).withColumn(
        "total", F.aggregate("vec", F.lit(0).cast("bigint"), lambda a, x: a + x)
    )


def events_user_daily_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Each user's 30-day vector of daily event counts."""
    return user_daily_vectors(Tables(spark, base).events)


def events_daily_closest_pairs(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k closest pairs of users by their daily event-count vectors."""
    v = user_daily_vectors(Tables(spark, base).events, idle=True)
    return pairsearch.closest_pairs(v, k, id_col="user_id")


EMBEDDING_POINTS_SQL = """
WITH e AS (SELECT * FROM embeddings
           WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL)) = 0),
m AS (SELECT len(embedding) AS l FROM e GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT vec_id AS id, list_transform(embedding, lambda x: floor(x::DOUBLE * 1000 + 0.5)::INT) AS vec, label
FROM e WHERE len(embedding) = (SELECT l FROM m)
"""

EMBEDDING_CLOSEST_PAIRS_SQL = f"""
WITH p AS ({EMBEDDING_POINTS_SQL}),
q AS (SELECT x.id AS id_a, y.id AS id_b,
             list_sum(list_transform(list_zip(x.vec, y.vec), lambda t: (t[1]::BIGINT - t[2]::BIGINT) * (t[1]::BIGINT - t[2]::BIGINT)))::BIGINT AS dist_sq
      FROM p x JOIN p y ON x.id < y.id)
SELECT (row_number() OVER (ORDER BY dist_sq, id_a, id_b))::INT AS rank, id_a, id_b, dist_sq, sqrt(dist_sq::DOUBLE) AS distance
FROM q ORDER BY dist_sq, id_a, id_b LIMIT 20
"""

EMBEDDING_LABEL_KNN_SQL = f"""
WITH p AS (SELECT * FROM ({EMBEDDING_POINTS_SQL}) WHERE label IS NOT NULL),
d AS (SELECT x.id, x.label, y.id AS nid, y.label AS nl,
             list_sum(list_transform(list_zip(x.vec, y.vec), lambda t: (t[1]::BIGINT - t[2]::BIGINT) * (t[1]::BIGINT - t[2]::BIGINT))) AS dsq
      FROM p x JOIN p y ON x.id <> y.id),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY dsq, nid) AS rk FROM d),
v AS (SELECT id, label, nl, count(*) AS votes, min(rk) AS first FROM r WHERE rk <= 5 GROUP BY id, label, nl),
b AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY votes DESC, first) AS o FROM v)
SELECT id AS vec_id, label, nl AS predicted, nl = label AS correct FROM b WHERE o = 1
"""

EVENTS_USER_DAILY_VECTORS_SQL = """
WITH e AS (SELECT user_id, ts::DATE AS d FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT min(d) AS d0 FROM e),
c AS (SELECT user_id, (d - (SELECT d0 FROM s))::INT AS day, count(*) AS n FROM e GROUP BY 1, 2),
k AS (SELECT * FROM c WHERE day >= 0 AND day < 30),
u AS (SELECT DISTINCT user_id FROM k),
g AS (SELECT u.user_id, r.day, coalesce(k.n, 0)::INT AS n FROM u CROSS JOIN range(30) r(day)
      LEFT JOIN k ON k.user_id = u.user_id AND k.day = r.day)
SELECT user_id, list(n ORDER BY day) AS vec, sum(n)::BIGINT AS total FROM g GROUP BY user_id
"""

EVENTS_DAILY_CLOSEST_PAIRS_SQL = f"""
WITH p AS ({EVENTS_USER_DAILY_VECTORS_SQL}),
q AS (SELECT x.user_id AS id_a, y.user_id AS id_b,
             list_sum(list_transform(list_zip(x.vec, y.vec), lambda t: (t[1]::BIGINT - t[2]::BIGINT) * (t[1]::BIGINT - t[2]::BIGINT)))::BIGINT AS dist_sq
      FROM p x JOIN p y ON x.user_id < y.user_id)
SELECT (row_number() OVER (ORDER BY dist_sq, id_a, id_b))::INT AS rank, id_a, id_b, dist_sq, sqrt(dist_sq::DOUBLE) AS distance
FROM q ORDER BY dist_sq, id_a, id_b LIMIT 20
"""
