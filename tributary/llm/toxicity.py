"""Toxicity scores for texts whose insults may be disguised.

Three steps:

1. Character trigrams of all documents give a language model.
2. Tokens with digits or symbols for letters, letters apart, or letters repeated are decoded: a Viterbi search
   over what each character may stand for picks the likeliest spelling under that model.
3. Words and word beginnings that mark toxic texts are learned from labelled documents, and one automaton
   looks for them in the restored text. The score is the chance that one of the marked words is right, taking
   their precisions as independent. Words with less evidence are hints: they grade texts without marks, but
   never lift them to the threshold.

Null and empty texts score as those without marks or hints: below all others, and higher the more of the labelled
documents are toxic.
Repeated documents each get a row. Without toxic labels every score is 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from tributary.llm.common import map_texts, slices, table

#: Most labelled documents that the marks are learned from, taken in the order of a hash of their ids.
LABELLED_DOCUMENTS = 10_000
THRESHOLD = 0.7

# What digits and symbols stand for in disguised words.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "*": "aeiou",
}
SEPARATORS = " .-_*"

#: Characters are folded into so many classes: 0 outside words, a to z, and others by remainder.
CLASSES = 64
_SPACED = r"(?<![^\W_])(?:[^\W_]|[@$€|+])(?:[ .\-_*]{1,3}(?:[^\W_]|[@$€|+])){2,}(?![^\W_])"
_SPACED_WORD = re.compile(_SPACED)
_SUSPECT = re.compile(_SPACED + r"|[\w@$!|+*€]+")
#: A letter three times in a row, or four letters doubled.
_REPEATED = re.compile(r"([^\W\d_])\1(?:\1|(?:\w*?([^\W\d_])\2){3})")
_GAP = re.compile(r"[ .\-_*]+")
#: Longer tokens hardly recur, so their spelling is not remembered.
_REMEMBERED = 40


def _class_table():
    import numpy as np

    classes = np.zeros(0x250, np.int64)
    classes[97:123] = np.arange(1, 27)
    for code in range(0xC0, 0x250):
        if chr(code).isalpha():
            classes[code] = 27 + code % (CLASSES - 27)
    return classes


def _codes(text: str, classes):
    import numpy as np

    code = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    return classes[np.where(code < len(classes), code, 0)]


def character_model(docs: DataFrame, text: str = "text"):
    """Log probabilities of a character class after two others, from the trigrams of all documents.

    The result has a fixed size, CLASSES ** 3.
    """
    import numpy as np

    texts = docs.select(F.concat(F.lit(" "), F.coalesce(docs[text], F.lit("")), F.lit(" ")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, total = _class_table(), np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            for part in slices(batch):
                c = _codes("".join(part.column("text").to_pylist()), classes)
                total += np.bincount((c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:], minlength=CLASSES**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])

    grams = texts.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full(CLASSES**3, 0.05)
    counts[grams["gram"].to_numpy(np.int64)] += grams["n"].to_numpy(np.float64)
    counts = counts.reshape(CLASSES, CLASSES, CLASSES)
    return np.log(counts / counts.sum(axis=2, keepdims=True)).astype(np.float32)


class Restorer:
    """Decodes disguised words under a character model."""

    EMIT = 3.0  # about the entropy of a letter: longer readings cost no more than shorter ones

    def __init__(self, model):
        self.model = model
        self.classes = _class_table()
        self.word = lru_cache(50_000)(self._decode)

    def _class(self, c: str) -> int:
        return int(self.classes[ord(c)]) if ord(c) < len(self.classes) else 0

    def _decode(self, token: str) -> str:
        """The best path through the lattice of readings; its state is the last two classes."""
        if _SPACED_WORD.fullmatch(token):
            gaps = _GAP.findall(token)
            narrow = min(map(len, gaps))
            # A wider gap may end a word; the model decides.
            token = _GAP.sub(lambda gap: " " if len(gap[0]) > narrow else "", token)
        doubled = bool(_REPEATED.search(token))
        # Letters are kept as a chain of pairs, so a long token costs no more a character than a short one.
        paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        for c, run in groupby(token.lower()):
            n = len(list(run))
            readings = [(c, 0.0)] if c.isalpha() else [(x, -0.5) for x in LOOKALIKES.get(c, "")]
            steps = [(x * k, cost) for x, cost in readings for k in ({1, 2} if n > 2 or n == 2 and doubled else {n})]
            if c == " ":
                steps.append((c, 0.0))
            if c in SEPARATORS or not readings:
                steps.append(("", -0.5))
            after: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (first, second), (score, out) in paths.items():
                for letters, cost in steps:
                    a, b, s = first, second, score + cost
                    for x in letters:
                        k = self._class(x)
                        a, b, s = b, k, s + self.EMIT + float(self.model[a, b, k])
                    if (a, b) not in after or after[a, b][0] < s:
                        after[a, b] = (s, (out, letters))
            paths = after
        best = max(paths, key=lambda at: paths[at][0] + float(self.model[at[0], at[1], 0]))
        out, parts = paths[best][1], []
        while out:
            out, letters = out
            parts.append(letters)
        return "".join(reversed(parts))

    def _token(self, match: re.Match) -> str:
        token = match[0]
        if token.isalpha() and not _REPEATED.search(token):
            return token
        bare = token.rstrip("!*+|")
        if not any(c.isalpha() for c in bare) or bare.isalpha() and not _REPEATED.search(bare):
            return token
        return (self.word if len(bare) <= _REMEMBERED else self._decode)(bare) + token[len(bare) :]

    def text(self, text: str) -> str:
        return _SUSPECT.sub(self._token, text)


_LETTERS = bytes(c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def plain_words(text: str) -> str:
    """Lower-case words of letters between single spaces, one Latin-1 character for each UTF-8 byte."""
    words = text.lower().encode("utf-8", "surrogatepass").translate(_LETTERS).split()
    return " %s " % b" ".join(words).decode("latin-1")


def learn_marks(texts: list[str], toxic: list[int]) -> list[tuple[str, float, bool]]:
    """Words (" word ") and beginnings (" begi") of toxic texts: their precision, and whether they are marks or hints.

    Texts that share the smallest hash of their word pairs are mostly copies; one of them counts. A mark must
    be so much commoner in toxic texts that chance would make less than one such mark in twenty vocabularies.
    A hint is a word with a third of that evidence.
    """
    import numpy as np

    ids: dict[str, int] = {}
    rows, groups = [], {}
    for text, label in zip(texts, toxic, strict=True):
        w = np.fromiter((ids.setdefault(x, len(ids)) for x in text.split()), np.int64)
        if not len(w):
            continue
        pairs = (w * 1_000_003 + np.roll(w, -1)) * np.int64(-7046029254386353131)
        if groups.setdefault((int(pairs.min()), label), len(rows)) == len(rows):
            rows.append((np.unique(w), label))
    if not rows:
        return []
    doc = np.repeat(np.arange(len(rows)), [len(w) for w, _ in rows])
    word = np.concatenate([w for w, _ in rows])
    label = np.array([y for _, y in rows])
    n_toxic = int(label.sum())
    base = (n_toxic + 0.5) / (len(rows) + 1)
    vocabulary = list(ids)
    found: dict[str, tuple[float, int]] = {}
    hints: dict[str, float] = {}
    for length in (4, 5, 6, 7, 8, None):
        keys: dict[str, int] = {}
        if length is None:
            key = np.arange(len(vocabulary))
            names = [f" {w} " for w in vocabulary]
        else:
            key = np.array([keys.setdefault(w[:length], len(keys)) if len(w) > length else -1 for w in vocabulary])
            names = [f" {k}" for k in keys]
        k = key[word]
        pair = np.unique(k[k >= 0] * len(rows) + doc[k >= 0])
        bad = np.bincount(pair // len(rows), label[pair % len(rows)], len(names))
        every = np.bincount(pair // len(rows), minlength=len(names))
        sure = (bad + n_toxic / len(rows)) / (every + 1)
        share = np.clip(bad / np.maximum(every, 1), 1e-9, 1 - 1e-9)
        evidence = every * (share * np.log(share / base) + (1 - share) * np.log((1 - share) / (1 - base)))
        needed = np.log(20 * len(names))
        if length is None:
            hints = {names[i]: float(sure[i]) for i in np.flatnonzero((evidence > needed / 3) & (share > base))}
        for i in np.flatnonzero((evidence > needed) & (sure >= THRESHOLD)):
            name = names[i]
            shorter = [name[:n] for n in range(5, len(name)) if name[:n] in found]
            if any(found[x][0] >= sure[i] for x in shorter):
                continue
            for x in shorter:  # a beginning whose toxic texts all hold this surer mark only adds mistakes
                if bad[i] >= 0.95 * found[x][1] and sure[i] > found[x][0] + 0.01:
                    del found[x]
            found[name] = (float(sure[i]), int(bad[i]))
    marks = [(name, value, True) for name, (value, _) in found.items()]
    return sorted(marks + [(name, value, False) for name, value in hints.items() if name not in found])


def chance(words: str, marks, base: float) -> float:
    """The score of a text's plain words, given an automaton of marks and hints as (precision, whether a mark)."""
    surest: dict[str, tuple[bool, float]] = {}
    for end, (sure, certain) in marks.iter(words):
        start = words.rfind(" ", 0, end) + 1
        word = words[start : words.index(" ", start)]
        surest[word] = max(surest.get(word, (False, 0.0)), (certain, sure))
    certain = any(mark for mark, _ in surest.values())
    wrong = 1.0 if certain else 1 - base
    for mark, sure in sorted(surest.values()):
        if mark == certain:
            wrong *= 1 - sure
    return 1 - wrong if certain else THRESHOLD * min(1 - wrong, 0.999)


def score_toxicity(
    docs: DataFrame,
    labelled: DataFrame,
    *,
    text: str = "text",
    carry: Sequence[str] | None = None,
    restored: bool = False,
    labelled_documents: int = LABELLED_DOCUMENTS,
) -> DataFrame:
    """Each document's input columns as ``row``, its ``score`` and, if asked for, the ``restored`` text.

    ``labelled`` has the columns ``doc_id`` and ``toxic`` (0 or 1) for documents that may be learned from; at
    most ``labelled_documents`` of them are.
    """
    context = docs.sparkSession.sparkContext
    model = context.broadcast(character_model(docs, text))
    known = labelled.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_documents)
    examples = docs.select(docs["doc_id"], docs[text].alias("text")).join(F.broadcast(known), "doc_id")

    def restore():
        restorer = Restorer(model.value)
        return lambda texts: {"words": [plain_words(restorer.text(t)) for t in texts]}

    words = map_texts(examples, "text", ["toxic"], [StructField("words", StringType())], restore)

    def learn(frame):
        import pandas as pd

        toxic = frame["toxic"].astype(int).tolist()
        marks = learn_marks(frame["words"].tolist(), toxic)
        return pd.DataFrame([("", sum(toxic) / len(toxic), False), *marks], columns=["mark", "sure", "certain"])

    # One group, bounded by labelled_documents.
    one = words.select(F.col("row.toxic").alias("toxic"), "words").groupBy(F.lit(0).alias("all"))
    learned = one.applyInPandas(learn, "mark string, sure double, certain boolean").collect()
    marks = {r["mark"]: (r["sure"], r["certain"]) for r in learned}
    base, _ = marks.pop("", (0.0, False))

    def start():
        import ahocorasick

        restorer, automaton = Restorer(model.value), ahocorasick.Automaton()
        for mark, value in marks.items():
            automaton.add_word(mark, value)
        automaton.make_automaton()

        def score(texts: list[str]) -> dict[str, list]:
            clear = [restorer.text(t) for t in texts]
            found = [chance(plain_words(t), automaton, base) if marks else THRESHOLD * base for t in clear]
            return {"score": found, "restored": clear}

        return score

    fields = [StructField("score", DoubleType()), *([StructField("restored", StringType())] if restored else [])]
    return map_texts(docs, text, carry, fields, start)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the third that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of the ids."""
    labels = table(spark, folder, "labels")
    scored = score_toxicity(table(spark, folder, "documents"), labels.where(~held_out(labels["doc_id"])), carry=["doc_id"])
    return scored.select(
        F.col("row.doc_id").alias("doc_id"),
        held_out(F.col("row.doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
