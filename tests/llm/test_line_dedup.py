"""Repeated runs of lines are deleted at every place but the first, compared with a search over all runs."""

import random

from tributary.llm.line_dedup import delete_repeated_runs


def brute(docs, min_words):
    """Delete every line inside a run of enough words that occurs at an earlier place."""
    docs = sorted(docs)
    lines = [(d, i, line.strip()) for d, text in docs for i, line in enumerate((text or "").split("\n")) if line.strip()]
    gone, seen = set(), set()
    for a in range(len(lines)):
        for b in range(a, len(lines)):
            if lines[b][0] != lines[a][0]:
                break
            run = tuple(line for _, _, line in lines[a : b + 1])
            if sum(len(x.split()) for x in run) >= min_words:
                if run in seen:
                    gone.update(x[:2] for x in lines[a : b + 1])
                seen.add(run)
    return {d: [x for x in ((i, line) for i, line in enumerate((text or "").split("\n"))) if (d, x[0]) not in gone] for d, text in docs}


def made_up_docs():
    rng = random.Random(4)
    lines = [" ".join(rng.choices(["red", "blue", "green", "grau", "été"], k=rng.randint(1, 9))) for _ in range(25)]
    passage = "\n".join(lines[:6])
    docs = ["\n".join(rng.choices(lines, k=rng.randint(0, 12))) for _ in range(150)]
    docs += [f"{rng.random()}\n{passage}\n\n{rng.random()}" for _ in range(50)]
    return list(enumerate([*docs, None, "", "\n\n", passage, passage, f"  {lines[0]}  \n{lines[1]}", "w " * 30_000]))


def test_equals_brute_force(spark):
    docs = made_up_docs()
    table = spark.createDataFrame(docs, "doc_id long, body string").selectExpr("*", "'x' as text", "1 as key").repartition(6)
    rows = delete_repeated_runs(table, text="body", min_words=12).collect()
    want = brute(docs, 12)
    assert len(rows) == len(docs)
    for r in rows:
        kept = [line for _, line in want[r.row.doc_id] if line.strip()]
        assert [line for line in r.text.split("\n") if line.strip()] == kept
        assert r.deleted_lines or r.text == (r.row.body or "")


def test_deletes_short_lines_at_both_ends_of_a_run(spark):
    lines = [" ".join(f"{name}{i}" for i in range(n)) for name, n in [("a", 15), ("b", 80), ("c", 20), ("d", 15)]]
    passage = "\n".join(lines)
    table = spark.createDataFrame([(1, passage), (2, f"before\n{passage}\nafter"), (3, passage)], "doc_id long, text string")
    got = {r.row.doc_id: (r.text, r.deleted_lines) for r in delete_repeated_runs(table).collect()}
    assert got == {1: (passage, 0), 2: ("before\nafter", 4), 3: ("", 4)}


def test_equal_rows_and_empty_table(spark):
    table = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c")], "doc_id long, text string")
    texts = sorted((r.row.doc_id or 0, r.text) for r in delete_repeated_runs(table, min_words=3).collect())
    assert texts == [(0, "a b c"), (1, ""), (1, "")]
    assert delete_repeated_runs(table.limit(0)).count() == 0
