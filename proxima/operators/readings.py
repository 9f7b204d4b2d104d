"""Sensor readings: cleaning, time-series vectors and delivery reports.

Readings arrive redelivered (identical rows share a ``reading_id``), corrected
(a new ``reading_id`` for the same ``(series_id, ts)`` with a later
``received_at``), late, with error values (null or negative), and partly outside
the 30-day span. One sensor may hold a large share of all rows, so every
aggregation here is keyed by something finer than the sensor (``(series_id,
ts)``, ``(series_id, day)``, ``(series_id, hour)``) or combines map-side before
the shuffle; no step collects a sensor's readings in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proxima.functions.vectors import dist_sq
from proxima.operators.boundedneighbors import nearest_stored_points

#: First day of the readings span; the span is SPAN_DAYS days from here.
SPAN_START = dt.date(2025, 3, 1)
SPAN_DAYS = 30
#: A reading counts as late when it arrives more than this many seconds after ts.
LATE_AFTER_SECONDS = 3600


def _span_start():
    return F.lit(SPAN_START).cast("date")


def in_span(ts="ts"):
    d = F.to_date(ts)
    return (d >= _span_start()) & (d < F.date_add(_span_start(), SPAN_DAYS))


def day_index(ts="ts"):
    return F.datediff(F.to_date(ts), _span_start())


def is_late(ts="ts", received="received_at"):
    return F.col(received) > F.col(ts) + F.expr(f"INTERVAL {LATE_AFTER_SECONDS} SECONDS")


def winning_readings(readings: DataFrame) -> DataFrame:
    """One row per ``(series_id, ts)``: the reading with the latest ``received_at``,
    ties to the larger ``reading_id`` (redelivered copies are identical, so they
    never change the winner)."""
    # The largest row as a whole, so that what decides it is shuffled once and not beside it.
    g = readings.groupBy("series_id", "ts").agg(F.max(F.struct("received_at", "reading_id", "value")).alias("_w"))
    return g.select("series_id", "ts", "_w.reading_id", "_w.value", "_w.received_at")


def clean_readings(readings: DataFrame) -> DataFrame:
    """One clean reading per sensor and measurement time inside the span."""
    r = readings.where(in_span())
    w = winning_readings(r)
    return w.where(F.col("value").isNotNull() & (F.col("value") >= 0))


def reading_quarantine(readings: DataFrame) -> DataFrame:
    """Distinct readings that the cleaning drops, with the reason: ``outside_span``,
    ``superseded`` (a later delivery for the same key exists) or ``bad_value``."""
    d = readings.dropDuplicates(["reading_id"])
    w = Window.partitionBy("series_id", "ts").orderBy(F.col("received_at").desc(), F.col("reading_id").desc())
    r = d.withColumn("_rn", F.row_number().over(w))
    reason = (
        F.when(~in_span(), F.lit("outside_span"))
        .when(F.col("_rn") > 1, F.lit("superseded"))
        .when(F.col("value").isNull() | (F.col("value") < 0), F.lit("bad_value"))
    )
    return r.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_rn")


def _vector_from_entries(entries_col: str, length: int):
    m = F.map_from_entries(F.col(entries_col))
    return F.transform(F.sequence(F.lit(0), F.lit(length - 1)),
                       lambda i: F.coalesce(F.element_at(m, i), F.lit(0).cast("bigint")))


def daily_vectors(clean: DataFrame) -> DataFrame:
    """Per sensor with a clean reading: 30 daily totals (``ARRAY<BIGINT>``)."""
    per_day = clean.groupBy("series_id", day_index().alias("_d")).agg(F.sum(F.col("value").cast("bigint")).alias("_t"))
    per_series = per_day.groupBy("series_id").agg(F.collect_list(F.struct("_d", "_t")).alias("_e"))
    return per_series.select("series_id", _vector_from_entries("_e", SPAN_DAYS).alias("vec"))


def most_similar_weeks(vectors: DataFrame) -> DataFrame:
    """Per sensor and seven-day window of its daily totals: the most similar window
    that shares no day with it, ties to the earlier one."""
    starts = F.sequence(F.lit(0), F.lit(SPAN_DAYS - 7))

    def compared(day):
        week, other = (F.slice("vec", d + 1, 7) for d in (F.col("start_day"), day))
        return F.struct(dist_sq(week, other).alias("dist_sq"), day.alias("match_day"))

    weeks = vectors.select("series_id", "vec", F.explode(starts).alias("start_day"))
    others = F.filter(starts, lambda day: F.abs(day - F.col("start_day")) >= 7)
    best = weeks.select("series_id", "start_day", F.array_min(F.transform(others, compared)).alias("m"))
    return best.select("series_id", "start_day", "m.match_day", "m.dist_sq",
                       F.sqrt(F.col("m.dist_sq").cast("double")).alias("distance"))


#: Most similar weeks whose continuations are averaged for a forecast.
FORECAST_MODELS = 5
_WEEK = 7


def forecast_last_week(vectors: DataFrame, k: int = FORECAST_MODELS) -> DataFrame:
    """A forecast of every sensor's last seven daily totals from the days before them:
    ``series_id, day, actual, forecast, naive``.

    The week before the last one is compared with all earlier weeks of all sensors that
    have a whole week after them; the means of what followed the ``k`` most similar ones
    are the forecast. ``naive`` repeats the week before. ``vectors`` are daily vectors."""
    known = SPAN_DAYS - _WEEK  # days that a forecast may look at
    starts = known - 2 * _WEEK + 1
    week = lambda first: F.slice("vec", first + 1, _WEEK)
    recent = vectors.select(F.lit("weeks").alias("collection"), F.col("series_id").alias("id"), week(F.lit(known - _WEEK)).alias("vec"))
    earlier = vectors.withColumn("first", F.explode(F.sequence(F.lit(0), F.lit(starts - 1))))
    earlier = earlier.select(F.lit("weeks").alias("collection"), (F.col("series_id") * starts + F.col("first")).alias("id"), week(F.col("first")).alias("vec"))
    models = nearest_stored_points(recent, earlier, k)
    models = models.select(F.col("query_id").alias("series_id"), F.floor(F.col("stored_id") / starts).alias("model_id"),
                           F.pmod("stored_id", F.lit(starts)).cast("int").alias("first"))
    followed = models.join(vectors.select(F.col("series_id").alias("model_id"), F.col("vec").alias("_model")), "model_id")
    followed = followed.select("series_id", F.posexplode(F.slice("_model", F.col("first") + _WEEK + 1, _WEEK)).alias("ahead", "total"))
    means = followed.groupBy("series_id", "ahead").agg(F.avg("total").alias("forecast"))
    day = F.col("ahead") + known
    return means.join(vectors.select("series_id", "vec"), "series_id").select(
        "series_id", day.cast("int").alias("day"), F.get("vec", day).cast("bigint").alias("actual"), "forecast",
        F.get("vec", day - _WEEK).cast("bigint").alias("naive"))


def hourly_profiles(clean: DataFrame) -> DataFrame:
    """Per sensor with a clean reading: total value per hour of day (``ARRAY<BIGINT>``, 24)."""
    per_hour = clean.groupBy("series_id", F.hour("ts").alias("_h")).agg(F.sum(F.col("value").cast("bigint")).alias("_t"))
    per_series = per_hour.groupBy("series_id").agg(F.collect_list(F.struct("_h", "_t")).alias("_e"))
    return per_series.select("series_id", _vector_from_entries("_e", 24).alias("vec"))


def with_kind(vectors: DataFrame, series: DataFrame) -> DataFrame:
    kinds = series.select("series_id", "kind")
    return vectors.join(kinds, "series_id", "left").select("series_id", "kind", "vec")


def lateness_report(readings: DataFrame) -> DataFrame:
    """Per measurement day: distinct readings, late ones, superseded ones, bad values, max delay."""
    d = readings.dropDuplicates(["reading_id"])
    w = Window.partitionBy("series_id", "ts").orderBy(F.col("received_at").desc(), F.col("reading_id").desc())
    r = d.withColumn("_sup", (F.row_number().over(w) > 1).cast("int"))
    delay = F.expr("timestampdiff(SECOND, ts, received_at)")
    return r.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_readings"),
        F.sum(is_late().cast("int")).cast("bigint").alias("n_late"),
        F.sum("_sup").cast("bigint").alias("n_superseded"),
        F.sum((F.col("value").isNull() | (F.col("value") < 0)).cast("int")).cast("bigint").alias("n_bad_value"),
        F.max(delay).cast("bigint").alias("max_delay_s"),
    )


def gap_report(clean: DataFrame, series: DataFrame) -> DataFrame:
    """Per sensor: days with a clean reading, missing days, longest run of missing
    days (edges included), first and last day, kind."""
    days = clean.select("series_id", day_index().alias("_d")).distinct()
    g = days.groupBy("series_id").agg(F.array_sort(F.collect_list("_d")).alias("_days"))
    before = F.concat(F.array(F.lit(-1)), F.col("_days"))
    after = F.concat(F.col("_days"), F.array(F.lit(SPAN_DAYS)))
    gaps = F.zip_with(before, after, lambda a, b: b - a - 1)
    out = g.select(
        "series_id",
        F.size("_days").cast("int").alias("n_days"),
        (F.lit(SPAN_DAYS) - F.size("_days")).cast("int").alias("n_missing"),
        F.array_max(gaps).cast("int").alias("longest_gap"),
        F.date_add(_span_start(), F.element_at("_days", 1)).alias("first_day"),
        F.date_add(_span_start(), F.element_at("_days", -1)).alias("last_day"),
    )
    kinds = series.select("series_id", "kind")
    return out.join(kinds, "series_id", "left").select(
        "series_id", "kind", "n_days", "n_missing", "longest_gap", "first_day", "last_day"
    )


def quality_report(readings: DataFrame, series: DataFrame) -> DataFrame:
    """Per sensor: rows, redelivered rows, corrected keys, null, error, late and out-of-span readings."""
    rows = readings.groupBy("series_id").agg(F.count(F.lit(1)).alias("n_rows"))
    d = readings.dropDuplicates(["reading_id"])
    flags = d.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("_n_distinct"),
        F.sum(F.col("value").isNull().cast("int")).alias("n_null"),
        F.count_if(F.col("value") == -1).alias("n_error"),
        F.sum(is_late().cast("int")).alias("n_late"),
        F.sum((~in_span()).cast("int")).alias("n_outside"),
    )
    corrected = (
        d.groupBy("series_id", "ts").agg(F.count(F.lit(1)).alias("_k"))
        .where(F.col("_k") > 1)
        .groupBy("series_id").agg(F.count(F.lit(1)).alias("n_corrected"))
    )
    known = series.select("series_id").distinct().withColumn("known", F.lit(True))
    j = rows.join(flags, "series_id").join(corrected, "series_id", "left").join(known, "series_id", "left")
    return j.select(
        "series_id",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        (F.col("n_rows") - F.col("_n_distinct")).cast("bigint").alias("n_repeats"),
        F.coalesce("n_corrected", F.lit(0)).cast("bigint").alias("n_corrected"),
        F.col("n_null").cast("bigint").alias("n_null"),
        F.col("n_error").cast("bigint").alias("n_error"),
        F.col("n_late").cast("bigint").alias("n_late"),
        F.col("n_outside").cast("bigint").alias("n_outside"),
        F.coalesce("known", F.lit(False)).alias("known"),
    )


def hourly_load(clean: DataFrame) -> DataFrame:
    """Per sensor and hour: clean readings and their total (map-side combined)."""
    # Built from its parts, so that the session's time zone plays no role.
    parts = [f("ts") for f in (F.year, F.month, F.day, F.hour)]
    hour = F.make_timestamp_ntz(*parts, F.lit(0), F.lit(0))
    return clean.groupBy("series_id", hour.alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_readings"),
        F.sum(F.col("value").cast("bigint")).cast("bigint").alias("total"),
    )
