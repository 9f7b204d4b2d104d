"""Balanced buckets: sizes, numbering, and the same closest pairs as a direct search."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, data_dir
from proxima.operators.buckets import balance_buckets
from proxima.plans import bucketing, store


@pytest.mark.parametrize("scale,most", [("sf0.001", 20), ("odd", 400), ("sf0.001", 3)])
def test_parts_and_their_closest_pairs(spark, tmp_path, scale, most):
    base, out = data_dir(scale), str(tmp_path / "out")
    rows = bucketing.balanced_buckets(spark, base, most, out).collect()
    assert sorted(r.point_id for r in rows) == sorted(r.point_id for r in store.current_points(spark, base).collect())
    sizes = Counter((r.collection, r.coarse_bucket, r.part) for r in rows)
    assert all(r.n_points == sizes[r.collection, r.coarse_bucket, r.part] <= most // 2 for r in rows)
    parts = Counter((c, b) for c, b, _ in sizes)
    assert all(p < parts[c, b] for c, b, p in sizes)
    assert_same(spark.read.parquet(f"{out}/closest_pairs"), store.CLOSEST_PAIRS_SQL, base)


def test_one_large_bucket(spark):
    points = spark.range(1000).selectExpr("id as point_id", "'c' as collection", "0 as bucket")
    sizes = Counter(r.part for r in balance_buckets(points, 14).collect())
    assert sorted(sizes) == list(range(143)) and set(sizes.values()) == {6, 7}


def test_points_are_read_once_and_numbered_by_cell_and_id(spark):
    n_read = spark.sparkContext.accumulator(0)
    rows = [(i or None, "c", i % 7 // 6, [i, -i]) for i in range(500)] + [(900, "lone", 3, [1])]
    read = spark.sparkContext.parallelize(rows, 3).map(lambda row: n_read.add(1) or row)
    found = balance_buckets(spark.createDataFrame(read, "point_id long, collection string, bucket int, vec array<int>"), 40).collect()
    assert n_read.value == len(rows)
    assert sorted(tuple(r)[:4] for r in found if r.point_id) == rows[1:]
    hashes = {r[0]: r[1] for r in spark.createDataFrame(rows, "id long, c string, b int, v array<int>").select("id", F.xxhash64("id")).collect()}
    for bucket in (("c", 0), ("c", 1), ("lone", 3)):
        points = {r.point_id: (r.part, r.n_points) for r in found if (r.collection, r.bucket) == bucket}
        n = len(points)
        parts = (n + 19) // 20
        order = sorted(points, key=lambda i: (hashes[i] % parts, i or 0))
        want = {i: at * parts // n for at, i in enumerate(order)}
        sizes = Counter(want.values())
        assert points == {i: (part, sizes[part]) for i, part in want.items()}
