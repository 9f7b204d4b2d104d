"""The string-fold bucket hash against a plain Python fold over the whole text."""

from hypothesis import given, settings
from hypothesis import strategies as st

from proxima.functions.hashing import bucket_of, fold_hash


def python_fold(sig):
    h = 0
    for ch in "".join(str(x) for x in sig):
        h = (h * 32 + ord(ch)) % 2**32
    return h - 2**32 if h >= 2**31 else h


def python_bucket(sig, modulus):
    h = python_fold(sig)
    r = abs(h) % modulus
    return -r if h < 0 else r


INT32 = st.integers(min_value=-(2**31), max_value=2**31 - 1)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(INT32, min_size=0, max_size=70), min_size=1, max_size=30))
def test_fold_matches_python(spark, sigs):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(sigs)], "i INT, sig ARRAY<INT>")
    rows = df.select("i", fold_hash("sig").alias("h"), bucket_of("sig", 5000).alias("b"),
                     bucket_of("sig", 7).alias("b7")).collect()
    for r in rows:
        s = sigs[r["i"]]
        assert r["h"] == python_fold(s)
        assert r["b"] == python_bucket(s, 5000)
        assert r["b7"] == python_bucket(s, 7)


def test_fold_edge_cases(spark):
    sigs = [[], [0], [1, 23], [12, 3], [-1], [2**31 - 1, -(2**31)], [7] * 64, [-5, 0, 123456]]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(sigs)], "i INT, sig ARRAY<INT>")
    got = {r["i"]: r["h"] for r in df.select("i", fold_hash("sig").alias("h")).collect()}
    assert got == {i: python_fold(s) for i, s in enumerate(sigs)}
    assert got[2] == got[3]
