"""Ranked search, compared with scores computed for every document."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tributary.llm.search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, rank int, score string, mark int", "item_id string, text string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, results=10):
    counted = [(row[0], Counter(terms(row[1]))) for row in docs]
    n_docs, total = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(terms(text))
    out = []
    for item, query in queries.items():
        scored = []
        for doc, c in counted:
            m = 10 + 90 * c.total() * n_docs // total if total else 0
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in query
                if c[t]
            )
            if score > 0:
                scored.append((-score, (doc is not None, doc or 0), doc))
        out += [(item, k + 1, doc, -s) for k, (s, _, doc) in enumerate(sorted(scored)[:results])]
    return sorted(out, key=repr)


def found(df):
    return sorted(((r.item_id, r["rank"], r.row.doc_id, r.score) for r in df.collect()), key=repr)


def corpus(seed=5, documents=400):
    """Made-up words of uneven frequency; long and very short texts, nulls, copies and repeated ids."""
    draw = random.Random(seed)
    words = [f"w{int(draw.expovariate(0.02))}" for _ in range(3000)] + ["Élan", "漢字", "don't", "A-B"]
    text = lambda n: draw.choice([" ", ", ", "\n"]).join(draw.choice(words) for _ in range(n))
    docs = [(i, text(draw.choice([0, 1, 5, 40, 40, 40, 900])), 1, "s", 2) for i in range(documents)]
    docs += [(1000 + i, docs[7 % documents][1], None, None, None) for i in range(30)]
    docs += [docs[9], (9, "w1 w1 élan", 1, None, 0), (None, "w2 w3", 1, None, 0), (500, None, 1, None, 0), (501, " ?! ", 1, None, 0)]
    items = [(f"q{i}", text(draw.choice([1, 3, 30]))) for i in range(25)]
    return docs, [*items, ("q1", "w4 W5 élan"), (None, docs[7][1]), ("none", None), ("other", "unheard-of"), ("copy", docs[7][1])]


def test_results_equal_brute_force(spark):
    docs, items = corpus()
    want = brute(docs, items)
    frame, queries = spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS)
    assert found(search(frame, queries)) == want
    # More queries than one part holds.
    assert found(search(frame, queries, carry=["doc_id"], part_bytes=2500)) == want


def test_candidates_too_many_to_send_are_joined(spark, monkeypatch):
    import tributary.llm.search as module

    monkeypatch.setattr(module, "SENT_CANDIDATES", 0)
    docs, items = corpus(6, 100)
    frame = spark.createDataFrame(docs, DOCS).withColumnRenamed("text", "body")
    assert found(search(frame, spark.createDataFrame(items, ITEMS), text="body", results=3)) == brute(docs, items, 3)


def test_empty_tables(spark):
    docs, items = corpus(7, 5)
    frame, queries = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)
    assert search(frame.limit(0), queries).count() == 0
    assert search(frame, queries.where(F.lit(False))).count() == 0
    assert search(frame.where("text IS NULL"), queries).count() == 0
