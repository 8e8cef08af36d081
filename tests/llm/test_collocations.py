"""Collocations of small corpora, compared with a count of every phrase."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tributary.llm.collocations import frequent_phrases, score_phrases

SCHEMA = "text string, lang string, phrase int, n string"


def corpus(seed=1, documents=300):
    """Made-up words with set phrases, in two languages; odd white space, null texts and languages, repeated rows."""
    draw = random.Random(seed)
    words = ["a", "b", "C", "dé", "e-f", "漢字", "g h", "i'"]
    fixed = ["new york city hall", "Of the", "one two three four five six"]
    rows = []
    for _ in range(documents):
        parts = [draw.choice(fixed) if draw.random() < 0.2 else draw.choice(words) for _ in range(draw.randint(0, 40))]
        text = "".join(p + draw.choice([" "] * 8 + ["  ", "\t", ", ", "\n", "! ", " \x0b"]) for p in parts)
        rows.append((text, draw.choice(["en", "en", "xx", None]), 1, None))
    return [*rows, *rows[:3], (None, "en", 1, None), ("", None, None, None), ("lonely " * 400, "und", 1, None), (" .!", "yy", None, None)]


def counted(rows, longest):
    phrases, totals = defaultdict(Counter), Counter()
    for text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                phrases[lang].update(" ".join(words[i : i + k]) for i in range(len(words) - k + 1))
    return phrases, totals


def ranked(rows, least, kept, share=100, longest=5):
    phrases, totals = counted(rows, longest)
    out = []
    for lang, f in phrases.items():
        n, scored = totals[lang], []
        candidates = {p: a for p, a in f.items() if a >= least and " " in p}
        for p, a in candidates.items():
            words = p.split(" ")
            if any(f" {p} " in f" {q} " and q != p and 100 * b >= share * a for q, b in candidates.items()):
                continue
            cuts = []
            for k in range(1, len(words)):
                l, r = f[" ".join(words[:k])], f[" ".join(words[k:])]
                cuts.append((1000 * a * n // (l * r), k, l, r))
            score, _, l, r = min(cuts)
            scored.append((-score, -a, p.encode(), (p, a, l, r, n, score)))
        out += [(lang, i + 1, *s[-1]) for i, s in enumerate(sorted(scored)[:kept])]
    return sorted(out)


def test_phrases_equal_a_full_count(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    phrases, totals = counted(rows, 3)
    want = {(lang, p, n) for lang, f in phrases.items() for p, n in f.items() if n >= 12}
    # Few slots put many phrases into the same ones; one shard makes a pass for each length.
    for shards, slots in ((3, 2**15), (1, 2**20)):
        found = frequent_phrases(docs, longest=3, least=12, shards=shards, slots=slots).collect()
        assert {(r.lang, r.phrase, r.n) for r in found if r.words} == want
        assert {r.lang: r.n for r in found if not r.words} == {k: v for k, v in totals.items() if v}


def test_languages_that_differ_in_case_or_white_space_are_apart(spark):
    names = ["en", "EN", "en ", "x y", "y x", "", None]
    rows = [(text, names[i % len(names)], 1, None) for i, (text, *_) in enumerate(corpus(3))]
    found = score_phrases(frequent_phrases(spark.createDataFrame(rows, SCHEMA), least=8, slots=2**16)).collect()
    assert sorted(tuple(r) for r in found) == ranked(rows, 8, 2000)


def test_phrases_in_slots_filled_early_are_counted_in_full(spark):
    rows = corpus(4, 600)
    phrases, _ = counted(rows, 5)
    want = {(lang, p, n) for lang, f in phrases.items() for p, n in f.items() if n >= 12}
    for slots in (2**8, 2**10):
        found = frequent_phrases(spark.createDataFrame(rows, SCHEMA), least=12, slots=slots).where("words > 0")
        assert {tuple(r) for r in found.select("lang", "phrase", "n").collect()} == want


def test_ranking_equals_brute_force(spark):
    rows = corpus(2)
    docs = spark.createDataFrame(rows, SCHEMA)
    phrases = frequent_phrases(docs, least=8, slots=2**16).cache()
    for kept, share in ((2000, 100), (7, 60)):
        found = sorted(tuple(r) for r in score_phrases(phrases, kept, share).collect())
        assert found == ranked(rows, 8, kept, share)


def test_scores_of_very_large_counts_are_exact(spark):
    n, a, l, r = 9_007_199_254_740_993, 3_002_399_751_580_331, 3_002_399_751_580_332, 3_002_399_751_580_335
    rows = [("en", "", 0, n), ("en", "x", 1, l), ("en", "y", 1, r), ("en", "x y", 2, a)]
    phrases = spark.createDataFrame(rows, "lang string, phrase string, words int, n long")
    assert score_phrases(phrases).first().score == 1000 * a * n // (l * r)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(None, None, None, None)], SCHEMA)
    assert score_phrases(frequent_phrases(docs, slots=2**15)).count() == 0
    assert score_phrases(frequent_phrases(docs.where(F.lit(False)), slots=2**15)).count() == 0
