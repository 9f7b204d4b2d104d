"""Nearest neighbours by bounds, histories of hot points and sampled distances, against
plain versions on small made-up rows."""

import datetime as dt
import random
from types import SimpleNamespace

from proxima.operators import changes, pairsearch, readings
from proxima.plans import embeddings, series


def far(u, v):
    return sum((x - y) ** 2 for x, y in zip(u, v))


def clustered(dice, n, first=0):
    """Points around a few far centres, with copies and, in "b", hardly any points."""
    centres = [[dice.randint(-500, 500) for _ in range(5)] for _ in range(8)]
    points = [("a", first + i, [x + dice.randint(0, 3) for x in dice.choice(centres)]) for i in range(n)]
    return [*points, *(("a", first + n + i, points[0][2]) for i in range(9)), ("b", first, [1]), ("b", first + 1, [5])]


def nearest(vec, others, k):
    return sorted((far(vec, w), j) for j, w in others)[:k]


def test_outliers_among_many_sensors_skip_far_blocks(spark, monkeypatch):
    points = [(i, v) for c, i, v in clustered(random.Random(6), 300) if c == "a"] + [(900, [5000] * 5)]
    vectors, modes, search = spark.createDataFrame(points, "series_id long, vec array<long>"), [], pairsearch._tile_search
    monkeypatch.setattr(series, "Tables", lambda *_: SimpleNamespace(readings=None))
    monkeypatch.setattr(series, "R", SimpleNamespace(clean_readings=lambda _: None, daily_vectors=lambda _: vectors))
    monkeypatch.setattr(pairsearch, "SKIPPING_BLOCKS", 0)
    monkeypatch.setattr(pairsearch, "BLOCK_POINTS", 100)
    monkeypatch.setattr(pairsearch, "_tile_search", lambda *args, **params: modes.append(args[2]) or search(*args, **params))
    got = [(r["rank"], r.series_id, r.neighbor_id, r.score) for r in series.series_outliers(spark, "", 5).collect()]
    scores = sorted((-d, i, j) for i, v in points for d, j in nearest(v, [(j, w) for j, w in points if j != i], 1))
    assert sorted(got) == [(n, i, j, -d) for n, (d, i, j) in enumerate(scores[:5], 1)]
    assert "neighbors" not in modes  # the mode that compares all pairs


def test_history_of_a_point_that_spans_several_tasks(spark):
    start, dice = dt.datetime(2025, 3, 1), random.Random(5)
    collections = spark.createDataFrame([("c", 1)], "name string, dim int")
    versions = [(i, "c", [i], start) for i in range(20)]
    feed = [(n, 7 if n % 2 else dice.randrange(20), "c", dice.choice(["upsert", "delete"]), start + dt.timedelta(minutes=1 + n // 3))
            for n in range(400)]
    rows = [(n, i, c, op, [n] if op == "upsert" else None, at, 0) for n, i, c, op, at in feed]
    history = changes.point_history(
        spark.createDataFrame(versions, "point_id long, collection string, vec array<int>, ingested_at timestamp_ntz"),
        spark.createDataFrame(rows, "change_id long, point_id long, collection string, op string, vec array<int>, changed_at timestamp_ntz, batch_no int"),
        collections, ranges=7)
    want = []
    for point in range(20):
        events = [(start, "upsert", [point])] + [(at, op, v) for _, i, _, op, v, at, _ in rows if i == point]
        seq = 0
        for (at, op, vec), after in zip(events, [*events[1:], None]):
            if op == "upsert":
                seq += 1
                ended = after and {"upsert": "update"}.get(after[1], after[1])
                want.append((point, seq, vec, at, after and after[0], ended))
    assert sorted(map(tuple, history.collect()), key=lambda r: r[:2]) == want


def by_bounds_and_in_full(monkeypatch, job):
    """The job's rows from the search by bounds, after checking that it is used and that the
    full search gives the same rows."""
    modes, search = [], pairsearch._tile_search
    monkeypatch.setattr(pairsearch, "_tile_search", lambda *args, **params: modes.append(args[2]) or search(*args, **params))
    full = sorted(map(tuple, job().collect()))
    assert "visits" not in modes
    monkeypatch.setattr(pairsearch, "SKIPPING_BLOCKS", 0)
    monkeypatch.setattr(pairsearch, "BLOCK_POINTS", 100)
    assert sorted(map(tuple, job().collect())) == full and "visits" in modes
    return full


def test_forecasts_from_many_weeks_skip_far_blocks(spark, monkeypatch):
    dice = random.Random(8)
    rows = [(i, [dice.choice([0, 5, 400]) + i % 3 for _ in range(30)]) for i in range(40)]
    vectors = spark.createDataFrame(rows, "series_id long, vec array<bigint>")
    assert len(by_bounds_and_in_full(monkeypatch, lambda: readings.forecast_last_week(vectors))) == 7 * len(rows)


def test_labels_of_many_embeddings_skip_far_blocks(spark, monkeypatch):
    dice = random.Random(9)
    rows = [(i, [dice.random() + i % 4 for _ in range(4)], i % 4) for i in range(160)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    monkeypatch.setattr(embeddings, "Tables", lambda *_: SimpleNamespace(embeddings=table))
    found = by_bounds_and_in_full(monkeypatch, lambda: embeddings.embedding_label_knn(spark, ""))
    assert len(found) == len(rows) and all(correct for *_, correct in found)
