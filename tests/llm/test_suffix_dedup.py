"""Bytes covered by repeated strings, compared with a table of all strings."""

import random
from collections import Counter

import numpy as np
import pytest

from tributary.llm import suffix_dedup
from tributary.llm.suffix_dedup import remove_repeats, repeated_windows


def brute(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        spans = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]))).reshape(-1, 2).tolist()
        out.append((np.frombuffer(d, np.uint8)[~gone].tobytes(), [tuple(s) for s in spans]))
    return out


def made_up_texts():
    rng = random.Random(8)
    noise = lambda n: "".join(rng.choices("abcdefghij é\n", k=n))
    passages = [noise(n) for n in (49, 50, 51, 90, 300)]
    texts = []
    for _ in range(120):
        parts = [noise(rng.randint(0, 80))]
        for p in rng.sample(passages, rng.randint(0, 3)):
            a = rng.randint(0, 10)
            parts += [p[a : len(p) - rng.randint(0, 10)], noise(rng.randint(0, 60))]
        texts.append("".join(parts))
    once = noise(3000)
    return [*texts, None, "", "a" * 400, "ab" * 100, once, once, noise(400) + once[100:180] + noise(10), "short", "short"]


@pytest.mark.parametrize("small", [False, True])
def test_equals_brute_force(spark, monkeypatch, small):
    if small:  # long texts in blocks, and sorting in many parts
        monkeypatch.setattr(suffix_dedup, "SLICE_BYTES", 700)
        monkeypatch.setattr(suffix_dedup, "SORTED_BYTES", 500)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as key", "2 as place")
    rows = remove_repeats(docs.repartition(5), length=50).collect()
    want = brute(texts, 50)
    assert len(rows) == len(texts)
    for r in rows:
        assert (bytes(r.kept), [(s.start, s.end) for s in r.spans]) == want[r.row.doc_id]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sort_finds_equal_windows():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 2, 3000).astype(np.uint8)
    starts = np.arange(len(data) - 11)
    windows = [data[i : i + 11].tobytes() for i in starts]
    assert repeated_windows(data, starts, 11).tolist() == [windows.count(w) > 1 for w in windows]
