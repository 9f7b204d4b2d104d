"""Closest pairs of points that change, and nearest stored points, against brute force
on small made-up points with many ties."""

import random

import pytest

from proxima import streaming
from proxima.operators import pairlists, pairsearch

POINT = "collection string, id long, vec array<int>, changed boolean"


def far(u, v):
    return sum((x - y) ** 2 for x, y in zip(u, v))


def all_pairs(points):
    """Sorted pairs of one collection's points, ``{id: vec}``."""
    return sorted((far(points[a], points[b]), a, b) for a in points for b in points if a < b)


def test_lists_follow_added_moved_and_removed_points(spark, monkeypatch):
    monkeypatch.setattr(pairlists, "RESERVE", 2)
    dice = random.Random(5)
    collections = spark.createDataFrame([("a", 3), ("b", 2), ("none", 2)], "name string, top_k int")
    lists = spark.createDataFrame([], pairlists.LIST_SCHEMA)
    points, searched = {}, []
    whole_search = pairlists.closest_pairs_of_changed
    monkeypatch.setattr(pairlists, "closest_pairs_of_changed", lambda *a: searched.append(1) or whole_search(*a))
    for step in range(6):
        changed = set()
        if step == 3:  # all close pairs of one collection go at once
            best = all_pairs({i: v for i, (c, v) in points.items() if c == "a"})[:6]
            for i in {i for _, *ends in best for i in ends}:
                del points[i]
        else:
            for i in dice.sample(range(30), 12 if step == 0 else 4):
                points[i] = (dice.choice("aab"), [dice.randint(0, 6), dice.randint(0, 6)])
                changed.add(i)
        rows = [(c, i, v, i in changed) for i, (c, v) in points.items()]
        lists = pairlists.update_lists(lists, spark.createDataFrame(rows, POINT), collections)
        lists = spark.createDataFrame(lists.collect(), pairlists.LIST_SCHEMA)
        got = sorted((r.collection, r.rank, r.dist_sq, r.id_a, r.id_b) for r in pairlists.listed_pairs(lists).collect())
        want = [(c, n, *p) for c, k in (("a", 3), ("b", 2))
                for n, p in enumerate(all_pairs({i: v for i, (d, v) in points.items() if d == c})[:k], 1)]
        assert got == want, step
    assert 6 < len(searched) < 12  # whole searches are needed at times, but not always


@pytest.mark.parametrize("block_points", [3, 2048])
def test_nearest_stored_points_with_ties_and_equal_ids(spark, block_points):
    dice = random.Random(7)
    new, old = ([("a", i, [dice.randint(0, 4), dice.randint(0, 4)]) for i in range(n)] for n in (11, 17))
    schema = "g string, id long, vec array<int>"
    queries = spark.createDataFrame([*new, ("empty", 1, [0, 0])], schema)
    stored = spark.createDataFrame([*old, ("other", 1, [0, 0])], schema)
    found = pairsearch.nearest_stored(queries, stored, ["g"], block_points=block_points)
    want = [("a", i, *min((far(v, w), j) for _, j, w in old)[::-1]) for _, i, v in new]
    assert sorted(map(tuple, found.collect())) == want


def test_pairs_follow_text_files_that_arrive_in_any_order(spark, tmp_path):
    # Made-up files with equal vectors, so that names and lines decide the ranks.
    files = {"m": ["p#1 1", "bad", "q#1 1"], "z": ["r#5 5", "s#1 2"], "a": ["t#1 1", "", "u#9 9"], "k": ["", "none"]}
    collections = spark.createDataFrame([("c", 2, 4)], "name string, dim int, top_k int")
    source, out = tmp_path / "in", str(tmp_path / "out")
    (source / "incoming" / "c").mkdir(parents=True)
    for name in [*files, "m"]:  # the last file is delivered again
        (source / "incoming" / "c" / name).write_text("\n".join(files[name]) + "\n")
        streaming.run_text_folder_pairs(spark, str(source), out, out + "-progress", collections)
    points = [((f"incoming/c/{name}", n), [int(x) for x in line.split("#")[1].split()])
              for name, lines in files.items() for n, line in enumerate(lines, 1) if "#" in line]
    want = sorted((far(v, w), *a, *b) for a, v in points for b, w in points if a < b)[:4]
    got = streaming.read_text_folder_pairs(spark, out).orderBy("rank").collect()
    assert [(r.dist_sq, r.file_a, r.line_a, r.file_b, r.line_b) for r in got] == want
    rejects = streaming.read_text_folder_quarantine(spark, out).collect()
    assert sorted((r.file_name[-1], r.line_no) for r in rejects) == [("a", 2), ("k", 1), ("k", 2), ("m", 2)]


@pytest.mark.parametrize("within", [False, True])
def test_many_changed_points_visit_only_blocks_with_near_sums(spark, monkeypatch, within):
    dice = random.Random(11)
    points = {i: [dice.randint(0, 900), dice.randint(0, 900)] for i in range(400)}
    points |= {i + 400: points[i] for i in range(0, 40, 2)}  # copies, so that the closest pairs tie
    rows = [("a", i, v, i % 2 == 0, 4 if within else 9) for i, v in points.items()]
    copies, tile_search = [], pairsearch._tile_search

    def counting(*args, **params):
        run = tile_search(*args, **params)
        return lambda tiles: copies.append(tiles.count()) or run(tiles)

    monkeypatch.setattr(pairsearch, "_tile_search", counting)
    search = pairsearch.pairs_of_changed_within if within else pairsearch.closest_pairs_of_changed
    found = search(spark.createDataFrame(rows, POINT + ", k int"), "changed", "k", ["collection"], block_points=8)
    want = [p for p in all_pairs(points) if p[1] % 2 == 0 or p[2] % 2 == 0]
    want = [p for p in want if p[0] <= 4] if within else want[:9]
    assert sorted((r.dist_sq, r.id_a, r.id_b) for r in found.collect()) == want
    assert sum(copies) < 6 * len(points)


def test_pairs_beyond_the_needed_distance_lead_to_no_other_block(spark, monkeypatch):
    points = {i: [100 * i, 0] for i in range(200)}
    rows = [("a", i, v, True, 2000, 25) for i, v in points.items()]
    copies, tile_search = [], pairsearch._tile_search

    def counting(*args, **params):
        run = tile_search(*args, **params)
        return lambda tiles: copies.append(tiles.count()) or run(tiles)

    monkeypatch.setattr(pairsearch, "_tile_search", counting)
    frame = spark.createDataFrame(rows, POINT + ", k int, needed int")
    found = pairsearch.closest_pairs_of_changed(frame, "changed", "k", ["collection"], block_points=8, within="needed")
    assert all(r.dist_sq > 25 for r in found.collect())
    assert copies[0] == len(points) and copies[1] < 50
