"""Disguised words are restored, and held-out documents are scored right."""

import random

import pytest

from tributary.llm.toxicity import Restorer, character_model, score_toxicity

# Made-up insults and filler; the insults are harmless inventions so that only learning can find them.
INSULTS = ["blorgface", "snurt", "quibhead", "dronkel"]
FILLER = "the river runs past old mills and green fields while people talk about bread music rain and work".split()
DISGUISES = [
    lambda w: w.replace("o", "0").replace("e", "3").replace("i", "1").replace("u", "u"),
    lambda w: " ".join(w),
    lambda w: "-".join(w),
    lambda w: w.replace(w[2], w[2] * 4, 1),
]


def corpus(n, disguise, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = rng.choices(FILLER, k=rng.randint(5, 60))
        toxic = i % 3 == 0
        if toxic:
            word = rng.choice(INSULTS)
            words.insert(rng.randrange(len(words)), rng.choice(DISGUISES)(word) if disguise else word)
        rows.append((i, " ".join(words), int(toxic)))
    return rows


@pytest.fixture(scope="module")
def plain(spark):
    return spark.createDataFrame(corpus(600, False, 1), "doc_id long, text string, toxic int")


def test_restores_disguised_words(plain):
    restorer = Restorer(character_model(plain))
    for word in INSULTS:
        for disguise in DISGUISES:
            assert restorer.text(f"see {disguise(word)}, you") == f"see {word}, you"
    for same in ["", "the year 2024, 50% off!!", "a plain text", "é\nü"]:
        assert restorer.text(same) == same


def test_restores_the_only_disguised_word_and_long_ones(plain):
    restorer = Restorer(character_model(plain))
    # Made-up disguises of the made-up insults above.
    for disguised, word in [("snur7", "snurt"), ("dronk€l", "dronkel"), ("s. n. u. r. t", "snurt"), ("sn" + "u" * 60 + "rt", "snurt")]:
        assert restorer.text(f"see {disguised}, you") == f"see {word}, you"
    phrase = "  ".join(" ".join(word) for word in INSULTS)
    assert restorer.text(phrase) == " ".join(INSULTS)
    assert len(restorer.text("a1" * 100_000)) == 200_000


def test_restores_mixed_disguises(plain):
    restorer = Restorer(character_model(plain))
    # Made-up disguises of a made-up insult, and a short word.
    for disguised in ["s n u r 7", "s.n.u.r.7", "ssnnuurrtt", "s   n   u   r   t"]:
        assert restorer.text(f"see {disguised}, you") == "see snurt, you"
    assert restorer.text("the o l d mills") == "the old mills"
    for same in ["on 1. 5. 2024", "committee", "3 - 4 - 5", "book"]:
        assert restorer.text(same) == same


def test_few_labels_still_grade_texts(spark, plain):
    few = plain.where("doc_id < 40")
    rows = score_toxicity(plain.where("doc_id < 400"), few.select("doc_id", "toxic")).collect()
    unseen = [r for r in rows if r.row.doc_id >= 40]
    bad, good = ([r.score for r in unseen if r.row.toxic == y] for y in (1, 0))
    above = sum((b > g) + (b == g) / 2 for b in bad for g in good) / (len(bad) * len(good))
    assert above > 0.7
    assert len({r.score for r in rows}) > 1


def test_held_out_accuracy(spark, plain):
    more = spark.createDataFrame([(10_000 + i, t, y) for i, t, y in corpus(300, True, 2)], plain.schema)
    odd = spark.createDataFrame([(None, None, None), (7, "", None), (7, "!!", None)], plain.schema)
    docs = plain.union(more).union(odd).selectExpr("doc_id", "text", "toxic as score")
    rows = score_toxicity(docs, plain.select("doc_id", "toxic"), restored=True).collect()
    assert len(rows) == 903
    assert all(0 <= r.score <= 1 for r in rows)
    unseen = [r for r in rows if (r.row.doc_id or 0) >= 10_000]
    right = sum((r.score >= 0.7) == bool(r.row.score) for r in unseen)
    assert right >= 0.97 * len(unseen)


def test_without_labels_or_rows(spark, plain):
    none = plain.select("doc_id", "toxic").limit(0)
    assert {r.score for r in score_toxicity(plain.limit(5), none).collect()} == {0.0}
    assert score_toxicity(plain.limit(0), none).count() == 0
