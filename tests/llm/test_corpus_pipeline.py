"""Each stage of the corpus pipeline keeps the documents that it should keep."""

import corpus_pipeline as pipeline
from tests.llm.test_toxicity import corpus

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Made-up texts.
LONG = " ".join(f"word{i}" for i in range(60))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts], SCHEMA)


def kept(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


def test_near_duplicates_leave_other_rows_with_their_id(spark):
    texts = [(3, LONG), (5, LONG + " more"), (5, "something else altogether in this one"), (6, None), (7, ""), (8, LONG), (9, "x"), (9, "x")]
    docs = documents(spark, texts)
    found = pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns
    assert kept(found) == sorted([(3, LONG), texts[2], (6, None), (7, ""), (9, "x")], key=repr)


def test_repeated_passages_leave_the_first(spark):
    other = " ".join(f"other{i}" for i in range(20))
    docs = documents(spark, [(1, f"{LONG}\nfirst"), (2, f"{other}\n{LONG}\n{other} again"), (3, LONG), (4, None), (5, "")])
    found = pipeline.drop_repeated_lines(spark, docs, "")
    rows = {r.doc_id: r for r in found.collect()}
    assert sorted(rows) == [1, 2, 4, 5]
    assert rows[1].text == f"{LONG}\nfirst" and LONG not in rows[2].text and other in rows[2].text
    assert rows[2].n_chars == len(rows[2].text)


def test_benchmark_passages_and_packing(spark, scratch):
    items = [("a", " ".join(f"asked{i}" for i in range(12)))]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents(spark, [(1, f"so: {items[0][1]}?"), (2, LONG), (3, None)])
    left = pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert left.columns == docs.columns and kept(left) == [(2, LONG), (3, None)]
    packed = pipeline.pack_documents(spark, left, scratch)
    assert {r.doc_id for r in packed.collect()} == {2, 3}


def test_toxic_documents_go(spark, scratch):
    rows = corpus(600, False, 1)
    labels = [(i, 1, toxic) for i, _, toxic in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = documents(spark, [*((i, text) for i, text, _ in rows), (1000, None), (1001, "")])
    left = {r.doc_id for r in pipeline.drop_toxic(spark, docs, scratch).collect()}
    assert left == {i for i, _, toxic in rows if not toxic} | {1000, 1001}
