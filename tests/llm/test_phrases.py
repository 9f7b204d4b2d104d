"""Collocations against a plain count of all phrases over small made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from odd_rows import no_documents, odd_documents
from proxima.llm import phrases
from proxima.llm.phrases import collocations, frequent_prefixes


def plain(rows, longest, least, covered, top):
    count, total = Counter(), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                count.update((lang or "und", *words[i : i + n]) for i in range(len(words) - n + 1))
    candidates = {p: a for p, a in count.items() if len(p) > 2 and a >= least}
    holder = Counter()
    for (lang, *words), a in candidates.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                holder[lang, *words[i : i + n]] = max(a, holder[lang, *words[i : i + n]])
    found = []
    for (lang, *words), a in candidates.items():
        if 100 * holder[lang, *words] >= covered * a:
            continue
        cuts = [(count[lang, *words[:k]], count[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        found.append((lang, -score, -a, " ".join(words).encode(), l, r))
    ranks, rows = Counter(), []
    for lang, score, a, phrase, l, r in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= top:
            rows.append((lang, ranks[lang], phrase.decode(), -a, l, r, total[lang], -score))
    return rows


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    words = ["New", "york", "the", "of", "a", "é", "漢字", "x\x85y", "İ", "b", "c\x00"]
    made = []
    for _ in range(400):
        text = "".join(draw.choices(words, range(11, 0, -1))[0] + draw.choice([" "] * 9 + ["\t", "  ", ". ", ",", "\n", " ! "]) for _ in range(draw.randint(0, 40)))
        made.append((draw.choice(["en", "en", "de", None, "und"]), text))
    return made + [("en", None), ("en", ""), ("fr", "..,"), (None, " ")] + made[:20]


@pytest.mark.parametrize("route_suffixes", [10**6, 900])  # the second spreads frequent words
@pytest.mark.parametrize("longest", [2, 3, 4])
def test_collocations_equal_a_plain_count(spark, rows, monkeypatch, route_suffixes, longest):
    monkeypatch.setattr(phrases, "ROUTE_SUFFIXES", route_suffixes)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    found = sorted(map(tuple, collocations(docs, longest, 10, 50, 40).collect()))
    assert found == plain(rows, longest, 10, 50, 40) and len(found) > 80


def test_quicksort_finds_every_frequent_prefix():
    draw = np.random.default_rng(2)
    for _ in range(50):
        keys = draw.integers(-1, 4, (draw.integers(0, 60), 3))
        keys[:, 1:][keys[:, :-1] < 0] = -1
        keys[:, 2][keys[:, 1] < 0] = -1
        weights, expected = draw.integers(1, 4, len(keys)), Counter()
        for row, n in zip(keys.tolist(), weights.tolist()):
            for depth in range(1, 4):
                if row[depth - 1] >= 0:
                    expected[tuple(row[:depth])] += n
        found = {tuple(keys[r, :d].tolist()): n for d, at, total in frequent_prefixes(keys, weights, [5, 5, 5]) for r, n in zip(at, total.tolist())}
        assert found == {k: n for k, n in expected.items() if n >= 5}


def test_odd_documents(spark):
    assert collocations(no_documents(spark)).collect() == []
    found = {r.phrase: r.a for r in collocations(odd_documents(spark)).collect()}
    assert found["one two three"] == 4000 and found["ten one two"] == 3999
