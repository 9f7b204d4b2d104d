"""Jobs that read or compare only a part of the points: that they do, that they lose
nothing by it, and that they go on after a stop."""

import os
import random

import pytest

from oracle import assert_same, data_dir
from proxima.operators import snapshots
from proxima.plans import changes
from proxima.sources.clustered import find_near, write_clustered

POINT = "point_id long, collection string, vec array<int>, top_k int"


def far(u, v):
    return sum((x - y) ** 2 for x, y in zip(u, v))


def clusters(n, dim, copies=0):
    """Made-up points around a few far centres, and copies of one of them."""
    dice = random.Random(dim)
    centres = [[dice.randint(-5000, 5000) for _ in range(dim)] for _ in range(25)]
    vectors = [[x + dice.randint(-40, 40) for x in dice.choice(centres)] for _ in range(n - copies)]
    return {i: v for i, v in enumerate(vectors + [vectors[0]] * copies)}


def test_lookups_read_few_files(spark, tmp_path):
    points, folder = clusters(2000, 8), str(tmp_path / "store")
    write_clustered(spark.createDataFrame([(i, "c", v, 1) for i, v in points.items()], POINT), folder)
    given = [3, 700, 10**6]  # the last one is not stored
    near, report = find_near(spark, folder, spark.createDataFrame([(i,) for i in given], "point_id long"), 9000)
    want = sorted((g, i, far(points[g], v)) for g in given[:2] for i, v in points.items() if i != g and far(points[g], v) <= 9000)
    assert sorted((r.given_id, r.point_id, r.dist_sq) for r in near.collect()) == want and want
    read = report.first()
    assert 0 < read.files_read < read.files / 2
    nothing, report = find_near(spark, folder, spark.createDataFrame([], "point_id long"), 9000)
    assert nothing.count() == 0 and report.first().files_read == 0


def test_snapshots_go_on_after_a_stop(spark, tmp_path, monkeypatch):
    base, folder, written = data_dir("odd"), str(tmp_path / "store"), []
    whole = snapshots._write_snapshot

    def stopping(events, *args):
        written.append(args)
        if len(written) in (3, 5):  # a part of the snapshot is there, but no mark
            events.limit(5).write.parquet(f"{args[0]}/snapshots/{args[1]}_partial{len(written)}")
            raise InterruptedError
        return whole(events, *args)

    monkeypatch.setattr(snapshots, "_write_snapshot", stopping)
    for _ in range(2):
        with pytest.raises(InterruptedError):
            changes.point_store_snapshots(spark, base, folder)
    assert_same(changes.point_store_snapshots(spark, base, folder), changes.POINT_STORE_SNAPSHOTS_SQL, base)
    n = len(written)
    assert_same(changes.point_store_snapshots(spark, base, folder), changes.POINT_STORE_SNAPSHOTS_SQL, base)
    assert len(written) == n and len(os.listdir(f"{folder}/batches")) <= 2  # copies of the stopped runs
    last = spark.read.parquet(snapshots.complete_snapshots(spark, folder)[max(snapshots.complete_snapshots(spark, folder))])
    assert_same(snapshots.stored_points(last), changes.APPLY_POINT_CHANGES_SQL, base)
