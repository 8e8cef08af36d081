"""Groups of alike texts and connected components, compared with brute force over all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tributary.llm import jaccard_join
from tributary.llm.graph import components
from tributary.llm.jaccard_join import near_duplicates
from tributary.llm.shingles import shingle_sets


def shingles(text, n=5):
    w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else ({tuple(w)} if w else set())


def roots(nodes, links):
    parent = {x: x for x in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in nodes}


def made_up_docs():
    """Families of edited copies around the threshold, chains, a shared passage, and odd texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts = []
    passage = [word() for _ in range(60)]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(3, 120))]
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [" ".join([*passage, *(word() for _ in range(rng.randint(5, 40)))]) for _ in range(40)]
    chain = [word() for _ in range(200)]
    texts += [" ".join(chain[i : i + 100]) for i in range(0, 100, 5)]
    texts += [None, "", " \t\n", "One two", "one\u000btwo", "one", "ONE", "a b c d e", "é b c d e", texts[0], texts[0], "x " * 20_000]
    return [(i * 7 % 1009, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("leaf", [500, 8])
def test_groups_equal_brute_force(spark, monkeypatch, leaf):
    monkeypatch.setattr(jaccard_join, "LEAF_DOCUMENTS", leaf)
    docs = made_up_docs()
    sets = {i: shingles(t) for i, t in docs}
    links = [
        (a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    want = roots(sets, links)
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as key", "2 as n").repartition(5)
    got = near_duplicates(table).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), want[i]) for i in sets}
    assert len(got) == len(docs)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@given(st.lists(st.text("aAb \té\n\x00", max_size=40) | st.none(), min_size=1, max_size=8), st.integers(0, 3))
@settings(max_examples=200, deadline=None)
def test_shingle_sets(texts, start):
    got = list(shingle_sets(pa.array(texts, pa.string()).slice(start), 2))
    want = [shingles(t, 2) for t in texts[start:]]
    assert [len(g) for g in got] == [len(w) for w in want]
    for g, w in zip(got, want, strict=True):
        for h, v in zip(got, want, strict=True):
            assert len(np.intersect1d(g, h)) == len(w & v)


def test_components(spark):
    rng = random.Random(9)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(330)] + [(i, i + 1) for i in range(1000, 1100)]
    links += [(5000, 5000 + i) for i in range(300)] + [(7, 7)]
    want = roots({x for pair in links for x in pair}, links)
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long").repartition(6)).collect()}
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert got == {x: want[x] for x in linked}
