"""Benchmark passages in documents, compared with a search for every window in every document."""

import re

from tributary.llm.decontamination import find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, window):
    out = []
    for doc, text in docs:
        have, hit, found = words(text), set(), set()
        for item, passage in items:
            w = words(passage)
            for i in range(max(1, len(w) - window + 1) if w else 0):
                part = w[i : i + window]
                for j in range(len(have) - len(part) + 1):
                    if have[j : j + len(part)] == part:
                        hit.update(range(j, j + len(part)))
                        found.add(item)
        out.append((doc, len(have), len(hit), sorted(found)))
    return sorted(out, key=repr)


# Made-up texts: nulls, repeated rows and ids, items shorter than a window, overlapping windows.
ITEMS = [("a", "One two THREE four five"), ("b", "five, six"), ("b", "élan vital"), ("c", None), ("d", "!!"), ("e", "two three four")]
DOCS = [
    (1, "zero one two three four five six seven"),
    (1, "zero one two three four five six seven"),
    (2, "ONE-two;three  four\nfive? Élan vital élan Vital"),
    (3, None),
    (None, "!? ..."),
    (4, "one two three and nothing else " * 50),
    (5, "twothree four five six"),
]


def found_rows(df):
    rows = [
        (r.row.doc_id, r.n_words, sum(s.end - s.start for s in r.words_hit), list(r["items"])) for r in df.collect()
    ]
    return sorted(rows, key=repr)


def tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").withColumnRenamed("text", "body")
    docs = docs.selectExpr("*", "body as row", "1 as n_words")
    return docs, spark.createDataFrame(ITEMS, "item_id string, text string")


def test_hits_equal_brute_force(spark):
    docs, items = tables(spark)
    want = brute(DOCS, ITEMS, 3)
    assert found_rows(find_passages(docs, items, text="body", window=3)) == want
    # A benchmark too large for one automaton is read in parts.
    assert found_rows(find_passages(docs, items, text="body", window=3, carry=["doc_id"], part_bytes=20)) == want


def test_spans_lead_back_to_the_original(spark):
    docs, items = tables(spark)
    for r in find_passages(docs, items, text="body", window=3).collect():
        for words_hit, span in zip(r.words_hit, r.spans, strict=True):
            assert words(r.row.body[span.start : span.end]) == words(r.row.body)[words_hit.start : words_hit.end]


def test_empty_tables(spark):
    docs, items = tables(spark)
    assert find_passages(docs.limit(0), items, text="body").count() == 0
    assert all(not r["items"] for r in find_passages(docs, items.limit(0), text="body").collect())
