"""Point text folders as a data source: reading, appending and streaming. All lines are
made up, the bad ones on purpose."""

import json

import pytest

from proxima.sources.pointtext import PointTextSource

GOOD = {"a#1 2": ("a", [1, 2]), "#+1 02  ": ("", [1, 2]), "b#-3 4#x#y": ("b", [-3, 4]), "é #2147483647 0": ("é ", [2**31 - 1, 0])}
BAD = ["", "a", "a#", "a# ", "a# 1 2", "a#1  2", "a#1\t2", "a#1 2.0", "a#1 2147483648", "a#1 2 3", "a#١ 2"]


def rows(table):
    return sorted((r.file_name, r.line_no, r.text_id, r.collection, r.vec) for r in table.collect())


def test_read_append_and_stream(spark, tmp_path):
    spark.dataSource.register(PointTextSource)
    folder, dims = tmp_path / "in", json.dumps({"c": 2, "new": 1})
    (folder / "incoming" / "c").mkdir(parents=True)
    (folder / "incoming" / "other").mkdir()
    lines = [*BAD, *GOOD, "a#1 2"]
    (folder / "incoming" / "c" / "one.txt").write_bytes("\r\n".join(lines).encode())
    (folder / "incoming" / "c" / "_hidden").write_text("h#1 2\n")
    (folder / "incoming" / "other" / "x").write_text("a#1 2\n")
    (folder / "empty").write_text("")
    want = [("incoming/c/one.txt", len(BAD) + i, t, "c", v) for i, (t, v) in enumerate([*GOOD.values(), ("a", [1, 2])], 1)]
    read = lambda: spark.read.format("point_text").option("dims", dims).load(str(folder))
    assert rows(read()) == sorted(want)

    def follow():
        stream = spark.readStream.format("point_text").option("dims", dims).load(str(folder))
        writer = stream.writeStream.option("checkpointLocation", str(tmp_path / "progress")).trigger(availableNow=True)
        writer.start(str(tmp_path / "out"), format="parquet").awaitTermination()
        return rows(spark.read.parquet(str(tmp_path / "out")))

    assert follow() == sorted(want)
    more = spark.createDataFrame([("c", "p", [5, 6]), ("new", "q", [7]), ("c", None, [8, 9])], "collection string, text_id string, vec array<int>")
    more.repartition(2).write.format("point_text").mode("append").save(str(folder))
    after = rows(read())
    assert sorted(r[2:] for r in after if r not in want) == [("", "c", [8, 9]), ("p", "c", [5, 6]), ("q", "new", [7])]
    assert (folder / "incoming" / "c" / "one.txt").read_bytes() == "\r\n".join(lines).encode()
    assert follow() == after == follow()


def test_failed_appends_leave_nothing_to_read(spark, tmp_path):
    spark.dataSource.register(PointTextSource)
    bad = spark.createDataFrame([("c", "p", [5]), ("c", "a#b", [6])], "collection string, text_id string, vec array<int>")
    with pytest.raises(Exception):
        bad.write.format("point_text").mode("append").save(str(tmp_path))
    assert spark.read.format("point_text").option("dims", '{"c": 1}').load(str(tmp_path)).count() == 0
    assert all(x.is_dir() or x.name.startswith(".") for x in tmp_path.rglob("*"))
