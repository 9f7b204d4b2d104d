"""Vector codes against a plain version that compares every part with every entry."""

import math
import random

import numpy as np
import pytest

from proxima.llm import vector_codes
from proxima.llm.vector_codes import NearestEntries, codebook_text, encode_vectors, train_codebooks, with_group_error

SCHEMA = "vec_id long, embedding array<float>, label int, _vec int"


def plain(rows, parts, entries, rounds):
    """Codebooks, and code and error by id, one part at a time."""
    usable = sorted((i, v) for i, v, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    cut = [[[math.floor(256 * x) for x in v[p * len(v) // parts : (p + 1) * len(v) // parts]] for p in range(parts)] for _, v in usable]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, part: min((distance(part, e), i) for i, e in enumerate(books[p]))
    for _ in range(rounds):
        found = [[[] for _ in book] for book in books]
        for v in cut:
            for p, part in enumerate(v):
                found[p][nearest(p, part)[1]].append(part)
        books = [[[sum(x) // len(own) for x in zip(*own)] if own else e for e, own in zip(book, f)] for book, f in zip(books, found)]
    best = [[nearest(p, part) for p, part in enumerate(v)] for v in cut]
    return books, [(i, "".join(f"{e:02x}" for _, e in b), sum(d for d, _ in b)) for (i, _), b in zip(usable, best)]


def test_codes_equal_a_plain_version(spark):
    draw = random.Random(3)
    f32 = lambda x: float(np.float32(x))
    rows = [(i, [f32(draw.choice([draw.gauss(0, 0.2), 0.25, -0.25])) for _ in range(12)], draw.choice([1, 2, None]), 7) for i in range(300, 0, -1)]
    rows += [(400, None, 1, 7), (401, [None] * 12, 1, 7), (402, [math.nan] * 12, 1, 7), (403, [math.inf] + [0.0] * 11, 1, 7), rows[0], rows[0]]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    books, expected = plain(rows, 4, 20, 2)
    found_books = train_codebooks(vectors, parts=4, entries=20, rounds=2)
    assert found_books.tolist() == books
    assert codebook_text(found_books) == ",".join(str(x) for book in books for e in book for x in e)
    found = with_group_error(encode_vectors(vectors, found_books)).collect()
    assert sorted((r.vec_id, r.code, r.error) for r in found) == sorted(expected)
    by_label = {}
    for r in found:
        by_label[r.label] = by_label.get(r.label, 0) + r.error
    assert all(r.label_error == by_label[r.label] and r["_vec"] == 7 for r in found)


def test_group_errors_without_a_broadcast(spark, monkeypatch):
    encoded = spark.createDataFrame([("00", 1, None), ("01", 2, None), ("02", 4, 5)], "code string, error long, label int")
    monkeypatch.setattr(vector_codes, "broadcast_if_small", lambda df: df)
    assert sorted((r.code, r.label_error) for r in with_group_error(encoded).collect()) == [("00", 3), ("01", 3), ("02", 4)]


def test_cells_with_equal_hashes_and_forgotten_cells(monkeypatch):
    draw = np.random.default_rng(5)
    books, vectors = draw.integers(-60, 60, (3, 17, 4)), draw.integers(-90, 90, (500, 3, 4))
    distances = ((vectors[:, :, None] - books[None]) ** 2).sum(axis=3)
    for name, value in (("scrambled", lambda x: x & np.uint64(3)), ("REMEMBERED_CELLS", 50)):
        with monkeypatch.context() as patch:
            patch.setattr(vector_codes, name, value)
            nearest = NearestEntries(books)
            for part in np.split(vectors, 5):
                nearest.assign(part)
            codes, errors = nearest.assign(vectors)
        assert (codes == distances.argmin(axis=2)).all() and (errors == distances.min(axis=2)).all()


def test_few_and_unequal_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert encode_vectors(none, train_codebooks(none)).collect() == []
    one = spark.createDataFrame([(None, [0.5] * 16, None, 1)], SCHEMA)
    assert [(r.code, r.error) for r in encode_vectors(one, train_codebooks(one)).collect()] == [("00" * 16, 0)]
    with pytest.raises(ValueError):
        train_codebooks(spark.createDataFrame([(1, [0.5] * 15, None, 1)], SCHEMA))
