"""Links between nearly equal vectors, compared with all pairs."""

import math

import numpy as np
import pytest

from tributary.llm import embedding_dedup
from tributary.llm.embedding_dedup import link_embeddings


def made_up_vectors():
    rng = np.random.default_rng(2)
    rows = []
    for label in (1, 2):
        rows += [(x, label) for x in rng.standard_normal((300, 16)).tolist()]
        for size in (2, 5, 60):
            base = rng.standard_normal(16)
            rows += [((base + 0.12 * rng.standard_normal(16)).tolist(), label) for _ in range(size)]
    same = rows[-1][0]
    rows += [(same, 2), (same, 2), (same, 1), (same, None), ([2 * v for v in same], 2), (same[:8], 2)]
    rows += [(None, 1), ([], 1), ([0.0] * 16, 1), ([math.nan] * 16, 1), ([math.inf] + [1.0] * 15, 1), ([None] + [1.0] * 15, 1)]
    return [(i * 13 % 2003, x, label) for i, (x, label) in enumerate(rows)]


def brute(rows, cosine):
    good = [
        (i, np.array(x), y)
        for i, x, y in rows
        if x and y is not None and all(v is not None and math.isfinite(v) for v in x) and any(x)
    ]
    near = {i: set() for i, _, _ in rows}
    for i, x, a in good:
        for j, y, b in good:
            if i != j and a == b and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= cosine:
                near[i].add(j)
    out = {}
    for i in near:
        seen, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (len(near[i]), min(seen))
    return out


@pytest.mark.parametrize("block", [2000, 20])
def test_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", block)
    monkeypatch.setattr(embedding_dedup, "CELL_VECTORS", 50)
    rows = made_up_vectors()
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as node", "2 as part")
    got = link_embeddings(vectors.repartition(4), recall=1.0).collect()
    assert len(got) == len(rows)
    want = brute(rows, 0.93)
    missed = sum(want[r.vec_id] != (r.n_links, r.component_id) for r in got)
    assert missed <= 0.01 * len(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_empty_table(spark):
    assert link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_audit_averages_links_to_other_vectors(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((200, 32))
    x = np.concatenate([base, base[:10] + 0.01])
    nodes = spark.createDataFrame([(i, 1, v.tolist(), 50 if i == 100 else 1) for i, v in enumerate(x)], "node long, part long, vector array<double>, copies long")
    pairs = [(i, 2) for k in range(6) for i in (k, 200 + k)]
    counts = spark.createDataFrame(pairs, "node long, linked long")
    assert embedding_dedup._recall(nodes, counts, 0.93) == pytest.approx(0.6)


def test_far_neighbours_lead_to_close_ones(spark):
    angles = np.linspace(0, 3, 60)
    rows = [(i, 1, i, [math.cos(t), math.sin(t)]) for i, t in enumerate(angles)]
    nodes = spark.createDataFrame(rows, "node long, part long, group long, vector array<double>")
    far = [(i, (i + step) % 60, -1.0) for i in range(60) for step in (17, 23, 31)]
    start = spark.createDataFrame(far, "a long, b long, cosine double")
    graph = embedding_dedup._descend(start, nodes, 8, 6).collect()
    nearest = {(r.a, r.b) for r in graph}
    assert sum((i, i + 1) in nearest for i in range(59)) >= 57


def test_links_between_families_that_fill_their_lists(spark):
    rng = np.random.default_rng(3)
    turn = math.acos(0.94)
    middles = [np.eye(64)[0], math.cos(turn) * np.eye(64)[0] + math.sin(turn) * np.eye(64)[1]]
    rows = [(i, (middles[i % 2] + 0.003 * rng.standard_normal(64)).tolist(), 1) for i in range(30)]
    got = link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == brute(rows, 0.93)
    assert {r.component_id for r in got} == {0}


def test_search_goes_on_with_longer_lists_after_a_failed_audit(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_VECTORS", 10)
    monkeypatch.setattr(embedding_dedup, "STARTS", 1)
    audits = []
    audit = embedding_dedup._recall
    monkeypatch.setattr(embedding_dedup, "_recall", lambda *a: audits.append(audit(*a)) or audits[-1])
    rng = np.random.default_rng(8)
    base = rng.standard_normal((150, 16))
    x = np.concatenate([base, base + 0.05 * rng.standard_normal(base.shape)])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = link_embeddings(vectors, neighbours=1, recall=1.0).collect()
    assert len(audits) > 1 and audits[0] < 1 == audits[-1]
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == brute(rows, 0.93)


def test_a_dense_family_is_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_VECTORS", 20)
    rng = np.random.default_rng(9)
    base = rng.standard_normal(16)
    rows = [(i, (base + 0.02 * rng.standard_normal(16)).tolist(), 1) for i in range(400)]
    got = link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(399, 0)}
