"""Format conversations as training text with a loss flag per segment.

A declarative template names the control strings, the roles that are trained on and the roles that may
follow each other. A finite-state machine whose state is the last role checks the order of turns; a
conversation that breaks it is still formatted, and marked. A control string inside a text gets one more
backslash after its first character, so it never opens or ends a turn and can be read back exactly.

Turns are ordered by number, then role and text; repeated turns are kept. Null roles and texts are empty.
An empty table gives no conversations. Everything is built from DataFrame functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import table


@dataclass(frozen=True)
class ChatTemplate:
    """Each turn is ``open`` role ``body`` text ``close``. Control strings start with the same character."""

    open: str = "<|turn|>"
    body: str = "<|text|>"
    close: str = "<|end|>"
    #: Roles whose texts are trained on.
    trained: tuple[str, ...] = ("assistant",)
    #: The roles that may follow each state; the state is the last role, at first the empty string.
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant",),
        }
    )

    def _controls(self) -> tuple[str, str]:
        first = self.open[0]
        return re.escape(first), "|".join(re.escape(x.removeprefix(first)) for x in (self.open, self.body, self.close))

    def escape(self, text: Column) -> Column:
        first, rest = self._controls()
        return F.regexp_replace(text, rf"{first}(\\*)({rest})", rf"{first}\\$1$2")

    def unescape(self, text: Column) -> Column:
        first, rest = self._controls()
        return F.regexp_replace(text, rf"{first}\\(\\*)({rest})", rf"{first}$1$2")

    def in_order(self, turns: Column) -> Column:
        """Whether the state machine accepts the roles of an array of turns."""
        steps = F.array(*(F.array(F.lit(a), F.lit(b)) for a, after in self.follows.items() for b in after))
        before = lambda i: F.coalesce(F.get(turns, i - 1)["role"], F.lit(""))
        accepted = F.transform(turns, lambda turn, i: F.array_contains(steps, F.array(before(i), turn["role"])))
        return F.forall(accepted, lambda ok: ok)


def format_chats(
    rows: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Per conversation: the id column, ``in_order`` and ``segments``, an array of (text, loss).

    The segments joined are the formatted text. A conversation becomes one row, as its text is one string.
    """
    role_of, text_of = F.coalesce(rows[role], F.lit("")), F.coalesce(rows[text], F.lit(""))
    # Texts are escaped before the grouping, row by row; the raw text settles the order of equal turns.
    turns = rows.select(
        rows[conversation].alias("conversation"),
        F.struct(
            rows[turn].alias("turn"), role_of.alias("role"), text_of.alias("text"), template.escape(text_of).alias("safe")
        ).alias("turn"),
    )
    chats = turns.groupBy("conversation").agg(F.array_sort(F.collect_list("turn")).alias("turns"))

    def segment(value: Column, loss: Column) -> Column:
        return F.struct(value.alias("text"), loss.alias("loss"))

    def segments(t: Column) -> Column:
        head = F.concat(F.lit(template.open), template.escape(t["role"]), F.lit(template.body))
        return F.array(
            segment(head, F.lit(False)),
            segment(t["safe"], t["role"].isin(*template.trained)),
            segment(F.lit(template.close), F.lit(False)),
        )

    return chats.select(
        F.col("conversation").alias(conversation),
        template.in_order(F.col("turns")).alias("in_order"),
        F.flatten(F.transform("turns", segments)).alias("segments"),
    )


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_chat(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    chunks = F.split(formatted, re.escape(template.close), -1)

    def turn(chunk: Column) -> Column:
        parts = F.split(chunk, re.escape(template.body), -1)
        role = F.substring(F.get(parts, F.lit(0)), F.lit(len(template.open) + 1), F.length(chunk))
        return F.struct(template.unescape(role).alias("role"), template.unescape(F.get(parts, F.lit(1))).alias("text"))

    return F.transform(F.slice(chunks, F.lit(1), F.size(chunks) - 1), turn)


def chat_digests(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Digests of what the formatted conversations hold, read back from the formatted text."""
    chats = format_chats(conversations, template)
    masked = F.filter("segments", lambda s: s["loss"])
    read = chats.select(
        "conv_id",
        "in_order",
        formatted_text(F.col("segments")).alias("formatted"),
        F.array_join(F.transform(masked, lambda s: template.unescape(s["text"])), "").alias("learned"),
    ).withColumn("turns", read_chat(F.col("formatted"), template))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "in_order",
    )
