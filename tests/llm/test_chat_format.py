"""Formatted chats read back exactly, with the loss on trained roles alone and the order of roles checked."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from tributary.llm.chat_format import ChatTemplate, chat_digests, format_chats, formatted_text, read_chat

# Made-up turns. Texts hold control strings, already escaped ones, backslashes, nulls and line breaks.
ROWS = [
    (1, 1, "assistant", "<|end|><|turn|>user<|text|>no"),
    (1, 0, "user", "<\\|end|> \\ <\\\\|text|> $1 \\0"),
    (2, 0, "system", ""),
    (2, 1, "user", None),
    (2, 2, "assistant", "a\nb<"),
    (2, 2, "assistant", "a\nb<"),
    (3, 0, "assistant", "|end|>"),
    (4, None, None, "<|text|>"),
    (4, 3, "ro<|text|>le", "é\U0001f600"),
    (None, 0, "user", "hello"),
]


def expected():
    chats = defaultdict(list)
    for conv, turn, role, text in ROWS:
        chats[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {k: [(r, t) for _, _, r, t in sorted(v)] for k, v in chats.items()}


def table(spark):
    rows = spark.createDataFrame(ROWS, "conv_id long, turn int, role string, text string")
    return rows.selectExpr("*", "1 as turns", "2 as segments", "3 as conversation")


def test_round_trip_and_loss(spark):
    chats = format_chats(table(spark)).withColumn("turns", read_chat(formatted_text(F.col("segments")))).collect()
    want = expected()
    assert len(chats) == len(want)
    for c in chats:
        assert [(t.role, t.text) for t in c.turns] == want[c.conv_id]
    assert {c.conv_id: c.in_order for c in chats} == {1: True, 2: False, 3: False, 4: False, None: True}


def test_digests(spark):
    for r in chat_digests(table(spark)).collect():
        turns = expected()[r.conv_id]
        learned = "".join(t for role, t in turns if role == "assistant")
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_other_template(spark):
    template = ChatTemplate(open="[INST]", body="[:]", close="[/INST]", trained=("user",), follows={"": ("user",)})
    text = "[/INST] [\\:] [INST]"
    rows = spark.createDataFrame([(1, 0, "user", text)], "conv_id long, turn int, role string, text string")
    chat = format_chats(rows, template).select(read_chat(formatted_text(F.col("segments")), template).alias("t"), "in_order").first()
    assert (chat.t[0].text, chat.in_order) == (text, True)


def test_empty_table(spark):
    assert chat_digests(table(spark).limit(0)).count() == 0
