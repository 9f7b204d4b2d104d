"""Text scores: counts against a plain version, probabilities that add up to one, and
better predictions of held-out texts than by counts. All texts are made up."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from odd_rows import no_documents, odd_documents
from proxima.llm import text_scores
from proxima.llm.text_scores import END, TextModel, score_texts, text_tokens, token_counts, train


def sentences(seed, n):
    """Texts in which a word depends on the one before it."""
    draw = random.Random(seed)
    words = [f"W{i}" for i in range(60)]
    texts = []
    for _ in range(n):
        at, text = draw.randrange(60), []
        for _ in range(draw.randint(0, 40)):
            text.append(words[at])
            at = (at * 7 + draw.choice([1, 1, 1, 5])) % 60
            if draw.random() < 0.05:
                text.append(f"rare{draw.randrange(500)}")
        texts.append(" ".join(text))
    return texts


@pytest.fixture(scope="module")
def learnt(spark):
    rows = [(i, t) for i, t in enumerate(sentences(1, 1500))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    counts = token_counts(docs).cache()
    return rows, counts, train(docs, counts)


@pytest.mark.parametrize("known_words", [100_000, 50])  # the second joins most words
def test_scores(spark, monkeypatch, learnt, known_words):
    rows, counts, model = learnt
    if known_words == 50:
        monkeypatch.setattr(text_scores, "KNOWN_WORDS", known_words)
        model = train(spark.createDataFrame(rows, "doc_id long, text string"), counts)
        assert 0 < len(model.counts) <= 50
    n = Counter(w for _, t in rows for w in text_tokens(t.encode()))
    assert {r.word.encode(): r.n for r in counts.collect()} == n and n[END] == len(rows)
    new = [(i, t) for i, t in enumerate([*sentences(2, 200), None, "", "unseen unseen W1", "W1\x0bw1"])]
    new += new[:5]
    found = score_texts(spark.createDataFrame(new, "doc_id long, text string"), model, counts).collect()
    total = sum(n.values()) + len(n) + 1
    assert len(found) == len(new)
    for r in found:
        tokens = text_tokens((r.text or "").encode())
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(w in n for w in tokens))
        assert math.isclose(r.base_score, sum(math.log10((n[w] + 1) / total) for w in tokens), rel_tol=1e-9)
    assert sum(r.score for r in found) > 0.8 * sum(r.base_score for r in found)  # both are negative


def test_probabilities_add_up_to_one(learnt):
    rows, counts, model = learnt
    n = Counter(w for _, t in rows for w in text_tokens(t.encode()))
    for before in ([b"w1", b"w8"], [b"unseen", b"w3"], []):
        total = 0.0
        for word in [*n, b"never seen"]:
            numbers, natural = model.read([[*before, word]])
            shared = numbers[-1] >= model.classed
            total += math.exp(natural[-1]) * ((n[word] + 1) / model.shared if shared else 1)
        assert abs(total - 1) < 1e-4


def test_learning_lowers_surprise():
    texts = [text_tokens(t.encode()) for t in sentences(3, 400)]
    n = Counter(w for t in texts for w in t)
    model = TextModel([w for w, _ in n.most_common()], [c for _, c in n.most_common()], sum(n.values()), len(n))
    before = model.read(texts)[1].mean()
    model.read(texts, learn=True)
    assert model.read(texts)[1].mean() > before + 0.5


def test_rare_words_tell_what_follows():
    """Of two words that the tasks do not know by heart, each announces another word."""
    texts = [[b"rare1", b"a", END], [b"rare2", b"b", END]] * 500
    model = TextModel([END, b"a", b"b"], [1000, 500, 500], 3000, 5)
    for _ in range(5):
        model.read(texts, learn=True)
    chance = lambda *words: math.exp(model.read([list(words)])[1][-1])
    assert chance(b"rare1", b"a") > 4 * chance(b"rare2", b"a") and chance(b"rare2", b"b") > 4 * chance(b"rare1", b"b")


def test_odd_and_no_documents(spark):
    docs, none = odd_documents(spark), no_documents(spark)
    counts = token_counts(docs)
    found = score_texts(docs, train(docs, counts), counts).collect()
    assert len(found) == docs.count() and all(r.n_known == r.n_tokens and r.metrics and np.isfinite(r.score) for r in found)
    nothing = train(none, token_counts(none))
    assert score_texts(none, nothing, token_counts(none)).collect() == []
    assert all(r.n_known == 0 and r.score == r.base_score == 0 for r in score_texts(docs, nothing, token_counts(none)).collect())
