"""Packed pieces hold every token of every document once, gapless and within the sequence size."""

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tributary.llm.packing import END_ID, pack


def made_up_texts():
    rng = np.random.default_rng(5)
    words = ["alpha", "beta", " gamma", "délta", "7", "\n"]
    texts = [" ".join(rng.choice(words, n)) for n in rng.integers(0, 90, 300)]
    return [*texts, None, "", "", "same text", "same text", "long " * 5000, "x<|endoftext|>y"]


def test_round_trip(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as start", "2 as offset")
    size = 64
    rows = pack(docs.repartition(7), size=size, open_windows=4).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert zlib.crc32(r.ids) == r.ids_crc32
        assert len(r.ids) == 4 * r.length > 0
        by_doc[r.row.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert len(by_doc) == len(texts)
    for doc, pieces in by_doc.items():
        pieces.sort(key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, END_ID]
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    used = []
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= size
        used.append(at)
    assert sum(used) / (size * len(used)) > 0.97


def test_long_white_space(spark):
    text = "a" + " " * 2_000_000 + "\n\tb"
    rows = pack(spark.createDataFrame([(1, text)], "doc_id long, text string"), carry=["doc_id"]).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = np.frombuffer(b"".join(bytes(r.ids) for r in sorted(rows, key=lambda r: r.start)), "<u4").tolist()
    assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, END_ID]


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0
