"""The tiled pair search against brute force over every pair, on hand-made rows.

Small ``block_points`` values force a group over many tiles, so the tests cover
the tile layout that large or skewed groups get; ``small_group_points`` decides
which groups take the self-join path instead (0: none, 5: only the small
groups, 32: all of them here)."""

import itertools
import math

import pytest

from proxima.operators import pairsearch

ROWS = [
    # group "a": repeated vectors, negatives, a far point
    ("a", 1, [0, 0, 0]), ("a", 2, [0, 0, 0]), ("a", 3, [1, -1, 2]), ("a", 4, [-3, 4, 0]),
    ("a", 5, [10, 10, 10]), ("a", 6, [1, -1, 2]), ("a", 7, [2, 2, 2]), ("a", 8, [-1000, 7, 3]),
    ("a", 9, [0, 1, 0]), ("a", 10, [5, -5, 5]), ("a", 11, [0, 0, 1]), ("a", 12, [3, 3, -3]),
    # group "b": a single point has no pairs
    ("b", 1, [4, 4, 4]),
    # group "c": two points
    ("c", 100, [1, 1, 1]), ("c", 7, [2, 2, 2]),
]


def brute_pairs(rows):
    out = {}
    for g in sorted({r[0] for r in rows}):
        pts = [(i, v) for gg, i, v in rows if gg == g]
        ps = []
        for (i, u), (j, v) in itertools.combinations(pts, 2):
            d = sum((x - y) ** 2 for x, y in zip(u, v))
            ps.append((d, min(i, j), max(i, j)))
        out[g] = sorted(ps)
    return out


@pytest.fixture(scope="module")
def points(spark):
    return spark.createDataFrame(ROWS, "g string, id bigint, vec array<int>")


PATHS = [(2, 0), (3, 0), (2048, 0), (2, 5), (2048, 5), (2048, 32)]


@pytest.mark.parametrize("block_points,small", PATHS)
def test_closest_pairs(points, block_points, small):
    k = 5
    got = pairsearch.closest_pairs(points, k, ["g"], block_points=block_points,
                                   small_group_points=small).collect()
    want = brute_pairs(ROWS)
    for g, ps in want.items():
        rows = sorted((r["rank"], r["dist_sq"], r["id_a"], r["id_b"]) for r in got if r["g"] == g)
        assert rows == [(n + 1, d, a, b) for n, (d, a, b) in enumerate(ps[:k])]
    assert all(math.isclose(r["distance"], math.sqrt(r["dist_sq"])) for r in got)


@pytest.mark.parametrize("block_points,small", PATHS)
def test_nearest_neighbors(points, block_points, small):
    k = 3
    got = pairsearch.nearest_neighbors(points, k, ["g"], block_points=block_points,
                                       small_group_points=small).collect()
    for g in {r[0] for r in ROWS}:
        pts = [(i, v) for gg, i, v in ROWS if gg == g]
        for i, u in pts:
            cand = sorted((sum((x - y) ** 2 for x, y in zip(u, v)), j) for j, v in pts if j != i)[:k]
            rows = sorted((r["rank"], r["dist_sq"], r["neighbor_id"]) for r in got
                          if r["g"] == g and r["point_id"] == i)
            assert rows == [(n + 1, d, j) for n, (d, j) in enumerate(cand)]


@pytest.mark.parametrize("block_points,small", PATHS)
def test_pairs_within(points, block_points, small):
    got = pairsearch.pairs_within(points, 14, ["g"], block_points=block_points,
                                  small_group_points=small).collect()
    want = sorted((g, d, a, b) for g, ps in brute_pairs(ROWS).items() for d, a, b in ps if d <= 14)
    assert sorted((r["g"], r["dist_sq"], r["id_a"], r["id_b"]) for r in got) == want


@pytest.mark.parametrize("block_points,small", PATHS)
def test_distance_histogram(points, block_points, small):
    got = pairsearch.distance_histogram(points, ["g"], block_points=block_points,
                                        small_group_points=small).collect()
    want = {}
    for g, ps in brute_pairs(ROWS).items():
        for d, _, _ in ps:
            b = int(math.floor(math.log2(d + 1)))
            want[(g, b)] = want.get((g, b), 0) + 1
    assert {(r["g"], r["bin"]): r["n_pairs"] for r in got if r["n_pairs"]} == want


def test_k_must_be_positive(points):
    with pytest.raises(ValueError):
        pairsearch.closest_pairs(points, 0, ["g"])


@pytest.mark.parametrize("small", [0, 32])
def test_per_group_k_column(spark, small):
    rows = [(g, i, v, 2 if g == "a" else 1) for g, i, v in ROWS]
    df = spark.createDataFrame(rows, "g string, id bigint, vec array<int>, k int")
    got = pairsearch.closest_pairs(df, "k", ["g"], block_points=3, small_group_points=small).collect()
    for g, ps in brute_pairs(ROWS).items():
        k = 2 if g == "a" else 1
        rows_g = sorted((r["rank"], r["dist_sq"], r["id_a"], r["id_b"]) for r in got if r["g"] == g)
        assert rows_g == [(n + 1, d, a, b) for n, (d, a, b) in enumerate(ps[:k])]


@pytest.mark.parametrize("small", [0, 32])
def test_mixed_lengths_raise(spark, small):
    df = spark.createDataFrame([("x", 1, [1, 2]), ("x", 2, [1, 2, 3])], "g string, id bigint, vec array<int>")
    with pytest.raises(Exception, match="differ in length"):
        pairsearch.closest_pairs(df, 3, ["g"], small_group_points=small).collect()


@pytest.mark.parametrize("small", [0, 32])
def test_null_coordinate_raises(spark, small):
    df = spark.createDataFrame([("x", 1, [1, None]), ("x", 2, [1, 2])], "g string, id bigint, vec array<int>")
    with pytest.raises(Exception, match="null"):
        pairsearch.closest_pairs(df, 3, ["g"], small_group_points=small).collect()


@pytest.mark.parametrize("bins", [1, 3, 64])
def test_ranked_bucket_pair_scores_exact_over_ranges(spark, bins):
    from proxima.operators import buckets

    rows = []
    for coll, n in (("p", 40), ("q", 7)):
        for i in range(n):
            # Repeated distances cross range boundaries; ids break the ties.
            rows.append((coll, 100 + i, i, i % 5, 1000 - i, (i * 7) % 11))
    df = spark.createDataFrame(rows, "collection string, bucket_hi int, bucket_lo int, id_a bigint, id_b bigint, dist_sq bigint")
    got = buckets.ranked_bucket_pair_scores(df, rank_bins=bins).collect()
    for coll in ("p", "q"):
        mine = [r for r in rows if r[0] == coll]
        want = sorted(mine, key=lambda r: (r[5], r[3], r[4], r[1], r[2]))
        have = sorted((r for r in got if r["collection"] == coll), key=lambda r: r["rank"])
        assert [r["rank"] for r in have] == list(range(1, len(want) + 1))
        assert [(r["bucket_hi"], r["bucket_lo"]) for r in have] == [(w[1], w[2]) for w in want]


@pytest.mark.parametrize("bins", [2, 8])
def test_ranked_bucket_pair_scores_exact_with_hot_distance(spark, bins):
    from proxima.operators import buckets

    # Three quarters of the scores share one distance; the ranges must still
    # rank them exactly by their tie-breakers.
    rows = [("p", 1000 + i, i, (i * 37) % 101, 500 - i, 9 if i % 4 else i) for i in range(200)]
    df = spark.createDataFrame(rows, "collection string, bucket_hi int, bucket_lo int, id_a bigint, id_b bigint, dist_sq bigint")
    got = sorted(buckets.ranked_bucket_pair_scores(df, rank_bins=bins).collect(), key=lambda r: r["rank"])
    want = sorted(rows, key=lambda r: (r[5], r[3], r[4], r[1], r[2]))
    assert [r["rank"] for r in got] == list(range(1, len(want) + 1))
    assert [(r["bucket_hi"], r["bucket_lo"]) for r in got] == [(w[1], w[2]) for w in want]


def test_far_tiles_are_skipped(spark, monkeypatch):
    # One frequent vector, so that blocks share a sum, and a spread of others.
    rows = [(i, [0, 0] if i % 3 == 0 else [i * 40, -i] if i % 3 == 1 else [i * 40, 1 - i]) for i in range(240)]
    df = spark.createDataFrame(rows, "id bigint, vec array<int>")
    tiles = []
    keep = pairsearch._tiles

    def counted(blocks, others):
        tiles.append(keep(blocks, others))
        return tiles[-1]

    monkeypatch.setattr(pairsearch, "_tiles", counted)
    want = brute_pairs([("x", *r) for r in rows])["x"]
    n_blocks = 240 // 8
    for ranges in (512, 7):
        monkeypatch.setattr(pairsearch, "SUM_RANGES", ranges)
        got = pairsearch.closest_pairs(df, 9, block_points=8).collect()
        assert [(r["dist_sq"], r["id_a"], r["id_b"]) for r in sorted(got, key=lambda r: r["rank"])] == want[:9]
        got = pairsearch.pairs_within(df, 5000, block_points=8).collect()
        assert sorted((r["dist_sq"], r["id_a"], r["id_b"]) for r in got) == [w for w in want if w[0] <= 5000]
    searched = tiles[0].where("_j != _blk").select("_ti", "_tj").distinct().count()
    assert searched < n_blocks * (n_blocks - 1) / 4


@pytest.fixture
def copied(monkeypatch):
    """All tables of tiles that a search forms."""
    tiles, keep = [], pairsearch._tiles

    def counted(blocks, others):
        tiles.append(keep(blocks, others))
        return tiles[-1]

    monkeypatch.setattr(pairsearch, "_tiles", counted)
    return tiles


def test_points_visit_only_blocks_near_their_own_sum(spark, copied):
    # Neighbouring blocks touch, but only the points at their edges can have a near one there.
    rows = [(i, [i * 10, i % 2]) for i in range(400)]
    df = spark.createDataFrame(rows, "id bigint, vec array<int>")
    got = pairsearch.pairs_within(df, 101, block_points=20).collect()
    assert sorted((r["id_a"], r["id_b"]) for r in got) == [(i, i + 1) for i in range(399)]
    assert copied[0].count() < 1.5 * len(rows)


def test_searches_through_blocks_do_not_copy_points_to_every_block(spark, copied):
    rows = [("g", i, [(i // 2) * 50, i % 2], i // 2 % 40, 6) for i in range(800)] + [("lone", 1, [1, 1], 0, 6)]
    df = spark.createDataFrame(rows, "g string, id bigint, vec array<int>, block int, k int")
    got = pairsearch.closest_pairs_of_blocks(df, "block", "k", ["g"]).orderBy("rank").collect()
    assert [(r["dist_sq"], r["id_a"], r["id_b"]) for r in got] == brute_pairs([r[:3] for r in rows])["g"][:6]
    assert copied[-1].count() < 3 * len(rows)


def test_closest_pairs_between_parts(spark):
    from proxima.operators import buckets

    # Part 3 holds one point, so some pairs of parts have too few pairs of their own.
    rows = [("g", i, [(i * 37) % 101, (i * 53) % 89], 3 if i == 0 else i % 3, 4) for i in range(60)]
    rows += [("h", i, [i, i], i, 4) for i in range(3)]
    df = spark.createDataFrame(rows, "collection string, point_id bigint, vec array<int>, bucket int, top_k int")
    got = buckets.local_closest_pairs(df, buckets.bucket_pairs(df), "top_k").collect()
    for g, n in (("g", 4), ("h", 3)):
        for hi, lo in ((a, b) for a in range(n) for b in range(a)):
            want = brute_pairs([r[:3] for r in rows if r[0] == g and r[3] in (hi, lo)])[g][:4]
            mine = [r for r in got if (r.collection, r.bucket_hi, r.bucket_lo) == (g, hi, lo)]
            assert [(r.dist_sq, r.id_a, r.id_b) for r in sorted(mine, key=lambda r: r["rank"])] == want
