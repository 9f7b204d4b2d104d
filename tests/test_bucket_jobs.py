"""Jobs over bucket layouts and station names, against values worked out in plain Python."""

import json
import os
from collections import Counter
from itertools import combinations

import pytest

from oracle import data_dir
from proxima.functions.hashing import INT32_MAX, INT32_MIN
from proxima.plans import bucketing, embeddings, series, store
from proxima.sources.tables import Tables
from test_hashing import python_bucket


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def bucket_by(spark, base):
    """A function from a collection, projection set and vector to the bucket."""
    t, models = Tables(spark, base), {}
    names = {r.collection_id: r for r in t.collections.collect()}
    for r in t.projections.orderBy("hash_no").collect():
        models.setdefault((names[r.collection_id].name, r.proj_set), []).append(r)
    moduli = {r.name: r.bucket_modulus for r in names.values()}

    def bucket(collection, proj_set, vec):
        values = [(sum(a * x for a, x in zip(p.direction, vec)) + p.offset) / p.width for p in models[collection, proj_set]]
        signature = [int(min(max(v, INT32_MIN), INT32_MAX)) for v in values]
        return python_bucket(signature, moduli[collection] if proj_set == "full" else 7)

    return bucket


def test_embedding_bucket_counts(spark, base, bucket_by):
    points = embeddings.embedding_points(Tables(spark, base).embeddings).collect()
    got = {r.proj_set: tuple(r)[1:] for r in bucketing.embedding_bucket_counts(spark, base).collect()}
    for proj_set in ("full", "coarse"):
        sizes = Counter(bucket_by("emb64", proj_set, p.vec) for p in points)
        n = len(sizes)
        assert got[proj_set] == (len(points), n, n * (n - 1) // 2, max(sizes.values()))


def test_recall_of_buckets(spark, base, bucket_by):
    points = {r.point_id: r for r in store.current_points(spark, base).collect()}
    true = [(r.collection, r.id_a, r.id_b) for r in store.points_closest_pairs(spark, base).collect()]
    for r in bucketing.lsh_recall(spark, base).collect():
        bucket = {i: bucket_by(r.collection, r.proj_set, p.vec) for i, p in points.items() if p.collection == r.collection}
        pairs = [(a, b) for c, a, b in true if c == r.collection]
        same = sum(bucket[a] == bucket[b] for a, b in pairs)
        share = sum(a == b for a, b in combinations(bucket.values(), 2)) / (len(bucket) * (len(bucket) - 1) / 2)
        assert (r.n_true, r.n_same) == (len(pairs), same)
        assert (r.recall, r.same_bucket_share) == pytest.approx((same / len(pairs), share))


def test_stations_that_differ_in_case_padding_or_composition_are_one(spark, tmp_path):
    names = ["Café  Süd 1", " CAFE\u0301 SÜD 1\t", "cafe süd 1", "Straße", "STRASSE", " ", None]
    rows = [(i, name, "flow" if i % 2 else "count") for i, name in enumerate(names)]
    spark.createDataFrame(rows, "series_id long, station string, kind string").write.parquet(str(tmp_path / "series.parquet"))
    got = {r.station: (r.n_series, r.kinds) for r in series.station_series_counts(spark, str(tmp_path)).collect()}
    both = ["count", "flow"]
    assert got == {"café süd 1": (2, both), "cafe süd 1": (1, ["count"]), "strasse": (2, both), None: (2, both)}
