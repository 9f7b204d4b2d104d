"""Results on small hand-made rows that are easy to get wrong: late and repeated
deliveries, line ends, null coordinates, time zones, users without recent events."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from proxima.operators import store as point_ops
from proxima.operators import buckets, changes, pairsearch, readings
from proxima.plans import bucketing, embeddings, store
from proxima.streaming import jobs

SF = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
READING = "reading_id long, series_id long, ts timestamp_ntz, value int, received_at timestamp_ntz"


@pytest.fixture
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_very_late_reading_is_stored_once(spark, tmp_path):
    day = lambda d: dt.datetime(2025, 3, d, 12)
    rows = [(1, 7, day(10), 5, day(10)), (2, 7, day(11), 6, day(11)), (3, 7, day(1), 7, day(1))]
    schema = spark.createDataFrame([], READING).schema
    source, out, totals = (str(tmp_path / x) for x in ("in", "out", "totals"))
    for delivery in (rows[:1], rows[:2], rows[1:], rows[2:]):  # each call is a restart
        spark.createDataFrame(delivery, schema).coalesce(1).write.mode("append").parquet(source)
        jobs.run_readings_dedup(spark, source, out, out + "-progress", schema)
        jobs.run_daily_totals(spark, source, totals, totals + "-progress", schema)
    assert sorted(tuple(r) for r in jobs.read_readings_dedup(spark, out).select(*schema.names).collect()) == rows
    assert {(r.day.day, r.total, r.n_readings) for r in jobs.read_daily_totals(spark, totals).collect()} == {(10, 5, 1), (11, 6, 1), (1, 7, 1)}


@pytest.mark.parametrize("run", [jobs.run_daily_totals, jobs.run_readings_dedup])
def test_deliveries_are_read_once(spark, tmp_path, monkeypatch, run):
    day = lambda d: dt.datetime(2025, 3, d, 12)
    first = [(1, 7, day(10), 5, day(10)), (2, None, day(10), None, day(10)), (3, 7, day(10), -1, day(11))]
    batches = [first + first[:2], first[1:] + [(4, 7, day(10), 6, day(11)), (5, 8, day(11), -1, day(11))], []]
    schema, n_read = spark.createDataFrame([], READING).schema, spark.sparkContext.accumulator(0)

    def deliver(_stream, _progress, handle):
        for n in (0, 1, 1, 2):  # one batch is repeated, as after a failure
            read = spark.sparkContext.parallelize(batches[n], 2).map(lambda row: n_read.add(1) or row)
            handle(spark.createDataFrame(read, schema), n)

    monkeypatch.setattr(jobs, "run_batches", deliver)
    out = str(tmp_path / "out")
    run(spark, str(tmp_path), out, "", schema)
    assert n_read.value == len(batches[0]) + 2 * len(batches[1])
    if run is jobs.run_daily_totals:
        found = {(r.series_id, r.day.day, r.total, r.n_readings) for r in jobs.read_daily_totals(spark, out).collect()}
        assert found == {(7, 10, 11, 3), (None, 10, 0, 1), (8, 11, 0, 1)}
    else:
        assert sorted(r.reading_id for r in jobs.read_readings_dedup(spark, out).collect()) == [1, 2, 3, 4, 5]


def test_sensor_with_null_values_has_no_errors(spark):
    t = dt.datetime(2025, 3, 2)
    rows = spark.createDataFrame([(1, 7, t, None, t)], READING)
    known = spark.createDataFrame([(7, "flow")], "series_id long, kind string")
    assert readings.quality_report(rows, known).first().n_error == 0


def test_latest_delivery_wins_and_each_column_is_shuffled_once(spark):
    t = lambda hour: dt.datetime(2025, 3, 2, hour)
    rows = [(1, 7, t(1), 9, t(2)), (2, 7, t(1), None, t(3)),  # the later one wins, though its value is null
            (3, 7, t(2), 9, t(3)), (4, 7, t(2), 1, t(3)), (4, 7, t(2), 1, t(3)),  # at equal times the larger id
            (5, None, t(1), 2, t(1)), (6, None, t(1), 3, None), (7, 8, None, -1, None)]
    found = readings.winning_readings(spark.createDataFrame(rows, READING))
    assert {(r.series_id, r.ts, r.reading_id, r.value, r.received_at) for r in found.collect()} == {
        (s, at, i, v, received) for i, s, at, v, received in (rows[1], rows[3], rows[5], rows[7])}
    node = found._jdf.queryExecution().sparkPlan()
    while "partial_" not in node.toString().splitlines()[0]:
        node = node.children().head()
    assert node.schema().simpleString().count("received_at:") == 1


def test_hours_and_instants_ignore_the_time_zone(spark, new_york):
    t = dt.datetime(2025, 3, 9, 2, 30)  # an hour that New York skips
    assert str(readings.hourly_load(spark.createDataFrame([(1, 7, t, 5, t)], READING)).select(F.col("hour").cast("string")).first()[0]) == "2025-03-09 02:00:00"
    versions = spark.createDataFrame([(1, "c", [1], dt.datetime(2025, 4, 2, 22))], "point_id long, collection string, vec array<int>, ingested_at timestamp_ntz")
    none = spark.createDataFrame([], "change_id long, point_id long, collection string, op string, vec array<int>, changed_at timestamp_ntz")
    collections = spark.createDataFrame([("c", 1)], "name string, dim int")
    assert changes.points_as_of(versions, none, collections, dt.datetime(2025, 4, 3)).count() == 1


def test_user_without_recent_events_is_a_zero_vector(spark):
    rows = [(1, dt.datetime(2025, 3, 1)), (2, dt.datetime(2025, 6, 1))]
    events = spark.createDataFrame(rows, "user_id long, ts timestamp_ntz")
    assert {r.user_id: r.total for r in embeddings.user_daily_vectors(events, idle=True).collect()} == {1: 1, 2: 0}
    assert [r.user_id for r in embeddings.user_daily_vectors(events).collect()] == [1]


@pytest.mark.parametrize("limit", [0, 1000])
def test_bad_vector_fails_for_any_number_of_collections(spark, monkeypatch, limit):
    monkeypatch.setattr(buckets, "MODEL_BROADCAST_ROWS", limit)
    model = "array<struct<direction:array<double>,offset:double,width:double>>"
    models = spark.createDataFrame([("c", [([1.0, 1.0], 0.0, 4.0)])], f"collection string, model {model}")
    for vec in ([1], [1, None]):
        points = spark.createDataFrame([("c", vec)], "collection string, vec array<int>")
        with pytest.raises(Exception, match="signature"):
            buckets.lsh_signatures(points, models).collect()


def test_approximate_pairs_are_close(spark):
    exact, found = {}, {}
    for r in store.points_closest_pairs(spark, SF).collect():
        exact.setdefault(r.collection, []).append(r.dist_sq)
    for r in bucketing.approx_closest_pairs_lsh(spark, SF).collect():
        found.setdefault(r.collection, []).append(r.dist_sq)
    for collection, distances in found.items():
        near = sum(d <= max(exact[collection]) for d in distances)
        assert near >= 0.9 * len(distances), collection


def test_text_file_delivered_again_is_not_loaded_twice(spark, tmp_path):
    schema = "line_id long, file_name string, line_no int, value string"
    collections = spark.createDataFrame([("c", 2)], "name string, dim int")
    rows = [(1, "incoming/c/a", 1, "x#1 2"), (2, "incoming/c/a", 2, "bad"), (3, "incoming/c/b", 1, "y#3 4")]
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for delivery in (rows[:2], rows[:2], rows):
        lines = spark.createDataFrame(delivery, schema)
        lines.coalesce(1).write.mode("append").parquet(source)
        jobs.run_point_lines_load(spark, source, out, out + "-progress", lines.schema, collections)
    assert sorted(r.line_id for r in jobs.read_point_lines_load(spark, out).collect()) == [1, 3]
    assert [r.line_id for r in jobs.read_point_lines_quarantine(spark, out, lines.schema).collect()] == [2]


def test_point_text_export_refuses_an_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        store.point_text_export(spark, SF, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_vectors_without_a_shared_segment_stay_out_of_the_search_for_near_copies(spark, monkeypatch):
    rows = [(i, [i, 100 + i, 200 + i]) for i in range(20)] + [(50, [0, 100, 199])]
    searched, within = [], pairsearch.pairs_within
    monkeypatch.setattr(pairsearch, "pairs_within", lambda points, *args, **more: searched.append(points.count()) or within(points, *args, **more))
    got = pairsearch.near_copies(spark.createDataFrame(rows, "id long, vec array<int>").selectExpr("1 AS g", "*"), 2, ["g"])
    assert [(r.id_a, r.id_b, r.dist_sq) for r in got.collect()] == [(0, 50, 1)]
    assert searched == [4]  # two points with two equal segments each


def test_near_copies_of_short_and_frequent_vectors(spark):
    rows = [(i, [i % 2, 0]) for i in range(50)] + [(50, [1, 2]), (51, [9, 9])]
    got = pairsearch.near_copies(spark.createDataFrame(rows, "id long, vec array<int>").selectExpr("1 AS g", "*"), 2, ["g"])
    far = lambda u, v: sum((x - y) ** 2 for x, y in zip(u, v))
    want = [(i, j, far(u, v)) for i, u in rows for j, v in rows if i < j and far(u, v) <= 2]
    assert sorted((r.id_a, r.id_b, r.dist_sq) for r in got.collect()) == want


def test_next_points_of_sparse_ids_and_one_large_collection(spark):
    ids = [i * 10**12 for i in range(300)]
    rows = [("a", i, [n]) for n, i in enumerate(ids)] + [("b", 5, [0]), ("c", 1, [0]), ("c", 10**15, [3])]
    got = point_ops.next_point_pairs(spark.createDataFrame(rows, "collection string, point_id long, vec array<int>"))
    want = [("a", i, j, 1) for i, j in zip(ids, ids[1:])] + [("c", 1, 10**15, 9)]
    assert sorted(tuple(r)[:4] for r in got.collect()) == want


def test_classifier_is_the_same_with_many_blocks_of_centroids(spark, monkeypatch):
    whole = sorted(map(tuple, embeddings.embedding_centroid_classifier(spark, SF).collect()))
    monkeypatch.setattr(embeddings, "CENTROIDS_PER_BLOCK", 2)
    assert sorted(map(tuple, embeddings.embedding_centroid_classifier(spark, SF).collect())) == whole


def test_distinct_vector_pairs_count_copies(spark):
    pairs = store.distinct_vector_closest_pairs(spark, SF).collect()
    copies = {(r.collection, r.keep_id): r.n_points for r in store.dedup_points(spark, SF).collect()}
    assert pairs and all(r.dist_sq > 0 for r in pairs)
    assert all((r.n_a, r.n_b) == (copies[r.collection, r.rep_a], copies[r.collection, r.rep_b]) for r in pairs)


def test_distance_shares_add_up(spark):
    shares = store.approx_pair_distance_histogram(spark, SF).groupBy("collection").agg(F.sum("share").alias("s"), F.count("*").alias("n"))
    assert all(abs(r.s - 1) < 1e-9 and r.n == 64 for r in shares.collect())
