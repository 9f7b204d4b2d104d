"""Jobs over sensor readings: cleaning, time-series vectors, reports and pair searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proxima.functions.text import normalise_name
from proxima.operators import pairsearch, readings as R
from proxima.operators.boundedneighbors import nearest_neighbors
from proxima.session import cut_lineage, shared_dir
from proxima.sources.tables import Tables, publish


def clean_readings(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """One clean reading per sensor and measurement time.

    Writes the cleaned readings (``out_dir/readings``) and the quarantined
    error and out-of-span readings with their reason (``out_dir/rejects``) to
    ``out_dir``, a new folder (by default under the shared checkpoint
    directory), and returns the cleaned table."""
    r = Tables(spark, base).readings
    target = out_dir or shared_dir(spark, "clean-readings")
    return publish({"readings": R.clean_readings(r), "rejects": R.reading_quarantine(r)}, target)["readings"]


def reading_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Readings the cleaning drops, with the reason."""
    return R.reading_quarantine(Tables(spark, base).readings)


def series_daily_vectors(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """30-day vectors of daily totals per sensor, with its kind, written as the
    table ``out_dir/series_vectors`` (a new folder, by default under the shared
    checkpoint directory) and returned from there."""
    t = Tables(spark, base)
    target = out_dir or shared_dir(spark, "series-vectors")
    vectors = R.with_kind(R.daily_vectors(R.clean_readings(t.readings)), t.series)
    return publish({"series_vectors": vectors}, target)["series_vectors"]


def series_week_matches(spark: SparkSession, base: str) -> DataFrame:
    """Each sensor's most similar other week for every week, to show recurring weeks
    (small distances) and unusual ones (large distances)."""
    return R.most_similar_weeks(R.daily_vectors(R.clean_readings(Tables(spark, base).readings)))


def series_week_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Every sensor's last week as forecast from similar earlier weeks of all sensors,
    beside the actual totals and those of the week before."""
    return R.forecast_last_week(cut_lineage(R.daily_vectors(R.clean_readings(Tables(spark, base).readings))))


def series_hourly_profiles(spark: SparkSession, base: str) -> DataFrame:
    """24-hour profiles of total values per sensor."""
    return R.hourly_profiles(R.clean_readings(Tables(spark, base).readings))


def series_closest_pairs(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k closest pairs of sensors by daily-total vectors."""
    v = R.daily_vectors(R.clean_readings(Tables(spark, base).readings))
    return pairsearch.closest_pairs(v, k, id_col="series_id")


def hourly_profile_closest_pairs(spark: SparkSession, base: str, k: int = 80) -> DataFrame:
    """The k closest pairs of sensors by 24-hour profiles."""
    v = R.hourly_profiles(R.clean_readings(Tables(spark, base).readings))
    return pairsearch.closest_pairs(v, k, id_col="series_id")


def closest_pairs_per_kind(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """Per sensor kind, the k closest pairs of sensors of that kind."""
    v = series_daily_vectors(spark, base).where(F.col("kind").isNotNull())
    return pairsearch.closest_pairs(v, k, ["kind"], id_col="series_id")


def series_outliers(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k sensors farthest from their nearest other sensor."""
    v = R.daily_vectors(R.clean_readings(Tables(spark, base).readings))
    nn = nearest_neighbors(v.withColumn("collection", F.lit("sensors")), 1, id_col="series_id")
    top = nn.select(F.col("point_id").alias("series_id"), "neighbor_id", F.col("dist_sq").alias("score")).orderBy(
        F.col("score").desc(), "series_id").limit(k)
    w = Window.orderBy(F.col("score").desc(), "series_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "series_id", "neighbor_id", "score")


def readings_lateness_report(spark: SparkSession, base: str) -> DataFrame:
    """Per measurement day: readings, late, superseded, bad values, max delay."""
    return R.lateness_report(Tables(spark, base).readings)


def series_gap_report(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor: covered and missing days and the longest gap."""
    t = Tables(spark, base)
    return R.gap_report(R.clean_readings(t.readings), t.series)


def series_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor: delivery problems in its readings."""
    t = Tables(spark, base)
    return R.quality_report(t.readings, t.series)


def hot_series_hourly_load(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and hour: clean readings and their total."""
    return R.hourly_load(R.clean_readings(Tables(spark, base).readings))


def station_series_counts(spark: SparkSession, base: str) -> DataFrame:
    """Sensors per normalised station name, with their sorted kinds."""
    s = Tables(spark, base).series.withColumn("station", normalise_name("station"))
    return s.groupBy("station").agg(
        F.count_distinct("series_id").cast("bigint").alias("n_series"),
        F.array_sort(F.collect_set("kind")).alias("kinds"),
    )


CLEAN_READINGS_SQL = """
WITH d AS (SELECT DISTINCT * FROM readings
           WHERE ts >= TIMESTAMP '2025-03-01' AND ts < TIMESTAMP '2025-03-31'),
r AS (SELECT *, row_number() OVER (PARTITION BY series_id, ts ORDER BY received_at DESC, reading_id DESC) AS rn FROM d)
SELECT series_id, ts, reading_id, value, received_at FROM r WHERE rn = 1 AND value IS NOT NULL AND value >= 0
"""

DAILY_VECTORS_SQL = f"""
WITH c AS ({CLEAN_READINGS_SQL}),
t AS (SELECT series_id, (ts::DATE - DATE '2025-03-01')::INT AS d, sum(value)::BIGINT AS v FROM c GROUP BY 1, 2),
s AS (SELECT DISTINCT series_id FROM t),
g AS (SELECT s.series_id, r.d, coalesce(t.v, 0)::BIGINT AS v FROM s CROSS JOIN range(30) r(d)
      LEFT JOIN t ON t.series_id = s.series_id AND t.d = r.d)
SELECT series_id, list(v ORDER BY d) AS vec FROM g GROUP BY series_id
"""

SERIES_DAILY_VECTORS_SQL = f"""
SELECT v.series_id, s.kind, v.vec FROM ({DAILY_VECTORS_SQL}) v LEFT JOIN series s USING (series_id)
"""

SERIES_HOURLY_PROFILES_SQL = f"""
WITH c AS ({CLEAN_READINGS_SQL}),
t AS (SELECT series_id, hour(ts) AS h, sum(value)::BIGINT AS v FROM c GROUP BY 1, 2),
s AS (SELECT DISTINCT series_id FROM t),
g AS (SELECT s.series_id, r.h, coalesce(t.v, 0)::BIGINT AS v FROM s CROSS JOIN range(24) r(h)
      LEFT JOIN t ON t.series_id = s.series_id AND t.h = r.h)
SELECT series_id, list(v ORDER BY h) AS vec FROM g GROUP BY series_id
"""


def _pairs_sql(points_sql: str, k: int, group: str | None = None) -> str:
    g_sel = f"x.{group}, " if group else ""
    g_join = f"x.{group} = y.{group} AND " if group else ""
    part = f"PARTITION BY {group} " if group else ""
    g_out = f"{group}, " if group else ""
    return f"""
WITH p AS ({points_sql}),
q AS (SELECT {g_sel}x.series_id AS id_a, y.series_id AS id_b,
             list_sum(list_transform(list_zip(x.vec, y.vec), lambda t: (t[1] - t[2]) * (t[1] - t[2])))::BIGINT AS dist_sq
      FROM p x JOIN p y ON {g_join}x.series_id < y.series_id),
r AS (SELECT *, row_number() OVER ({part}ORDER BY dist_sq, id_a, id_b) AS rank FROM q)
SELECT {g_out}rank::INT AS rank, id_a, id_b, dist_sq, sqrt(dist_sq::DOUBLE) AS distance FROM r WHERE rank <= {k}
"""


SERIES_CLOSEST_PAIRS_SQL = _pairs_sql(DAILY_VECTORS_SQL, 20)
HOURLY_PROFILE_CLOSEST_PAIRS_SQL = _pairs_sql(SERIES_HOURLY_PROFILES_SQL, 80)
CLOSEST_PAIRS_PER_KIND_SQL = _pairs_sql(
    f"SELECT * FROM ({SERIES_DAILY_VECTORS_SQL}) WHERE kind IS NOT NULL", 20, "kind")

SERIES_OUTLIERS_SQL = f"""
WITH p AS ({DAILY_VECTORS_SQL}),
q AS (SELECT x.series_id, y.series_id AS neighbor_id,
             list_sum(list_transform(list_zip(x.vec, y.vec), lambda t: (t[1] - t[2]) * (t[1] - t[2])))::BIGINT AS score
      FROM p x JOIN p y ON x.series_id <> y.series_id),
n AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY score, neighbor_id) AS rn FROM q),
b AS (SELECT series_id, neighbor_id, score FROM n WHERE rn = 1)
SELECT (row_number() OVER (ORDER BY score DESC, series_id))::INT AS rank, series_id, neighbor_id, score
FROM b ORDER BY score DESC, series_id LIMIT 20
"""

READINGS_LATENESS_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM readings),
r AS (SELECT *, row_number() OVER (PARTITION BY series_id, ts ORDER BY received_at DESC, reading_id DESC) AS rn FROM d)
SELECT ts::DATE AS day, count(*) AS n_readings,
       count(*) FILTER (WHERE received_at > ts + INTERVAL 1 HOUR) AS n_late,
       count(*) FILTER (WHERE rn > 1) AS n_superseded,
       count(*) FILTER (WHERE value IS NULL OR value < 0) AS n_bad_value,
       max(trunc((epoch_us(received_at) - epoch_us(ts)) / 1e6))::BIGINT AS max_delay_s
FROM r GROUP BY 1
"""

SERIES_GAP_REPORT_SQL = f"""
WITH c AS ({CLEAN_READINGS_SQL}),
d AS (SELECT DISTINCT series_id, (ts::DATE - DATE '2025-03-01')::INT AS d FROM c),
g AS (SELECT series_id, d, lag(d, 1, -1) OVER (PARTITION BY series_id ORDER BY d) AS prev FROM d),
u AS (SELECT series_id, count(*) AS n_days, max(d - prev - 1) AS inner_gap, min(d) AS d0, max(d) AS d1 FROM g GROUP BY 1)
SELECT u.series_id, s.kind, u.n_days::INT AS n_days, (30 - u.n_days)::INT AS n_missing,
       greatest(u.inner_gap, 29 - u.d1)::INT AS longest_gap,
       (DATE '2025-03-01' + u.d0::INT) AS first_day, (DATE '2025-03-01' + u.d1::INT) AS last_day
FROM u LEFT JOIN series s USING (series_id)
"""

SERIES_QUALITY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM readings),
rows AS (SELECT series_id, count(*) AS n_rows FROM readings GROUP BY 1),
f AS (SELECT series_id, count(*) AS nd, count(*) FILTER (WHERE value IS NULL) AS n_null,
             count(*) FILTER (WHERE value = -1) AS n_error,
             count(*) FILTER (WHERE received_at > ts + INTERVAL 1 HOUR) AS n_late,
             count(*) FILTER (WHERE NOT (ts >= TIMESTAMP '2025-03-01' AND ts < TIMESTAMP '2025-03-31')) AS n_outside
      FROM d GROUP BY 1),
k AS (SELECT series_id, count(*) AS n_corrected FROM (SELECT series_id, ts FROM d GROUP BY 1, 2 HAVING count(*) > 1) GROUP BY 1)
SELECT r.series_id, r.n_rows, r.n_rows - f.nd AS n_repeats, coalesce(k.n_corrected, 0) AS n_corrected,
       f.n_null, f.n_error, f.n_late, f.n_outside, r.series_id IN (SELECT series_id FROM series) AS known
FROM rows r JOIN f USING (series_id) LEFT JOIN k USING (series_id)
"""

HOT_SERIES_HOURLY_LOAD_SQL = f"""
SELECT series_id, date_trunc('hour', ts) AS hour, count(*) AS n_readings, sum(value)::BIGINT AS total
FROM ({CLEAN_READINGS_SQL}) GROUP BY 1, 2
"""

SERIES_WEEK_MATCHES_SQL = f"""
WITH w AS (SELECT series_id, d::INT AS d, vec[d + 1:d + 7] AS week
           FROM ({SERIES_DAILY_VECTORS_SQL}), range(24) t(d)),
p AS (SELECT a.series_id, a.d AS start_day, b.d AS match_day,
             list_sum(list_transform(list_zip(a.week, b.week), lambda t: (t[1] - t[2]) * (t[1] - t[2])))::BIGINT AS dist_sq
      FROM w a JOIN w b ON a.series_id = b.series_id AND abs(a.d - b.d) >= 7)
SELECT *, sqrt(dist_sq::DOUBLE) AS distance FROM p
QUALIFY row_number() OVER (PARTITION BY series_id, start_day ORDER BY dist_sq, match_day) = 1
"""

SERIES_WEEK_FORECAST_SQL = f"""
WITH v AS MATERIALIZED (SELECT series_id, vec FROM ({SERIES_DAILY_VECTORS_SQL})),
w AS (SELECT series_id AS model, f, vec[f + 1 : f + 7] AS week, vec[f + 8 : f + 14] AS after FROM v, range(10) t(f)),
d AS (SELECT v.series_id, w.after, row_number() OVER (PARTITION BY v.series_id ORDER BY
        list_sum(list_transform(list_zip(v.vec[17:23], w.week), lambda t: (t[1]::BIGINT - t[2]::BIGINT) * (t[1]::BIGINT - t[2]::BIGINT))), model, f) AS rn
      FROM v, w),
m AS (SELECT series_id, h, avg(after[h]) AS forecast FROM d, range(1, 8) t(h) WHERE rn <= 5 GROUP BY ALL)
SELECT series_id, (22 + h)::INT AS day, vec[23 + h]::BIGINT AS actual, forecast, vec[16 + h]::BIGINT AS naive FROM m JOIN v USING (series_id)
"""
