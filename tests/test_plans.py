"""Physical plans: the pair search runs as a tiled Arrow kernel without a
Cartesian product or row-at-a-time Python, bucket pairing broadcasts its
bounded side, and scans read only the columns a job needs."""

import pytest

from oracle import data_dir
from proxima.operators import buckets
from proxima.plans import bucketing, series
from proxima.sources.tables import Tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, data_dir("sf0.001"))


def test_bucket_pairs_broadcast_the_bounded_side(spark, tables):
    plan = plan_of(bucketing.bucket_pairs(spark, tables.base))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan


def test_no_row_at_a_time_python(spark, tables):
    for job in (bucketing.bucket_ids, bucketing.local_closest_pairs, series.series_closest_pairs,
                series.hot_series_hourly_load):
        assert "BatchEvalPython" not in plan_of(job(spark, tables.base))


def test_scan_reads_only_needed_columns(spark, tables):
    # The bucket ids need the points' ids, collections, vectors and load times,
    # never their source.
    plan = plan_of(bucketing.bucket_ids(spark, tables.base))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "points.parquet" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema: ")[1]
        assert "point_id" in schema and "vec" in schema
        assert "source" not in schema
