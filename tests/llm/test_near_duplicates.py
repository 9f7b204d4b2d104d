"""Fingerprints and their links against a comparison of all pairs."""

import random

import pytest

from odd_rows import no_documents, odd_documents
from proxima.llm import simhash
from proxima.operators.components import connected_components


def _signed(x):
    return x - (1 << 64) if x >> 63 else x


def _groups(root_of):
    found = {}
    for node, root in root_of.items():
        found.setdefault(root, set()).add(node)
    return {frozenset(g) for g in found.values()}


@pytest.mark.parametrize("distance,values_per_group", [(4, 3_000_000), (4, 20_000), (3, 20_000), (1, 20_000)])
def test_links_join_what_all_pairs_join(spark, monkeypatch, distance, values_per_group):
    monkeypatch.setattr(simhash, "VALUES_PER_GROUP", values_per_group)
    draw = random.Random(3)
    base = [draw.getrandbits(64) for _ in range(150)]
    near = [b ^ sum(1 << i for i in draw.sample(range(64), draw.randint(1, 6))) for b in base for _ in range(4)]
    prints = sorted(set(base + near))
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(prints):
        for b in prints[i + 1 :]:
            if (a ^ b).bit_count() <= distance:
                root[find(b)] = find(a)
    rows = spark.createDataFrame([(_signed(p),) for p in prints], "fingerprint long")
    found = {r.node: r.root for r in connected_components(simhash.linked_fingerprints(rows, distance)).collect()}
    assert _groups({_signed(p): found.get(_signed(p), _signed(p)) for p in prints}) == _groups({_signed(p): find(p) for p in prints})


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(50)] + [(1000, 1001 + i) for i in range(50)] + [(7, 7), (None, 3)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(51)} | {1000 + i: 1000 for i in range(51)}


def test_odd_rows(spark):
    rows = simhash.near_duplicates(odd_documents(spark), 4, 4).collect()
    assert len(rows) == 9
    assert {r.component_id for r in rows if r.fingerprint == 0} == {1}
    assert simhash.near_duplicates(no_documents(spark), 4, 4).count() == 0


def test_components_take_the_smallest_id_of_all_their_rows(spark):
    # made-up texts that differ in one place; rows without an id link others but name nothing
    draw = random.Random(4)
    words = [str(i) for i in range(400)]
    texts = [" ".join([*words[:i], "x", *words[i:]]) for i in range(0, 400, 10)]
    rows = [(draw.choice([None, *range(1000)]), draw.choice(texts)) for _ in range(150)] + [(None, "alone")]
    for distance in (1, 4):
        found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, distance).collect()
        prints = sorted({r.fingerprint for r in found})
        group = {p: {p} for p in prints}
        for a in prints:
            for b in prints:
                if bin((a ^ b) & (2**64 - 1)).count("1") <= distance and group[a] is not group[b]:
                    group[a] |= group[b]
                    for p in group[a]:
                        group[p] = group[a]
        for r in found:
            ids = [x.doc_id for x in found if x.fingerprint in group[r.fingerprint] and x.doc_id is not None]
            assert r.component_id == min(ids, default=None)
