"""Jobs whose result SQL does not state: checked against straightforward NumPy
versions of the same definitions, against exact counts, or by round trip."""

import numpy as np
import pytest

from oracle import data_dir
from proxima.plans import embeddings, store
from proxima.sources.tables import Tables


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


def _groups(rows, key, id_col="point_id"):
    out = {}
    for r in rows:
        out.setdefault(r[key], []).append((r[id_col], np.array(r["vec"], dtype=np.float64)))
    return {g: sorted(v, key=lambda p: p[0]) for g, v in out.items()}


def _lloyd(points, k=40, rounds=20):
    ids = [p[0] for p in points]
    x = np.stack([p[1] for p in points])
    c = x[:k].copy()
    assign = None
    for _ in range(rounds):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for j in range(k):
            if (assign == j).any():
                c[j] = x[assign == j].mean(axis=0)
    d = ((x - c[assign]) ** 2).sum(axis=1)
    return {i: (int(a), float(v)) for i, a, v in zip(ids, assign, d)}


def test_collection_centroids(spark, base):
    cur = store.current_points(spark, base).collect()
    got = {r["collection"]: r for r in store.collection_centroids(spark, base).collect()}
    groups = _groups(cur, "collection")
    assert set(got) == set(groups)
    for g, pts in groups.items():
        x = np.stack([p[1] for p in pts])
        m = x.mean(axis=0)
        assert got[g]["n_points"] == len(pts)
        assert np.allclose(got[g]["centroid"], m)
        assert got[g]["mean_dist_sq"] == pytest.approx(((x - m) ** 2).sum(axis=1).mean(), rel=1e-9)


def test_centroid_classifier_accuracy(spark, base):
    pts = embeddings.embedding_points(Tables(spark, base).embeddings).where("label IS NOT NULL").collect()
    train = [r for r in pts if r["id"] % 2 == 0]
    test = [r for r in pts if r["id"] % 2 == 1]
    labels = sorted({r["label"] for r in train})
    cents = np.stack([np.mean([r["vec"] for r in train if r["label"] == lab], axis=0) for lab in labels])
    want = {}
    for r in test:
        d = ((cents - np.array(r["vec"], dtype=np.float64)) ** 2).sum(axis=1)
        pred = labels[int(d.argmin())]
        n, ok = want.get(r["label"], (0, 0))
        want[r["label"]] = (n + 1, ok + int(pred == r["label"]))
    got = {r["label"]: r for r in embeddings.embedding_centroid_classifier(spark, base).collect()}
    assert set(got) == set(want)
    for lab, (n, ok) in want.items():
        assert (got[lab]["n_test"], got[lab]["n_correct"]) == (n, ok)
        assert got[lab]["accuracy"] == pytest.approx(ok / n)
