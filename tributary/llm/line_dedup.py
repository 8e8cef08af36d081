"""Delete runs of lines that an earlier document, or the same one, already holds.

A run counts from ``min_words`` words on. Any such run is covered by windows: the fewest lines from one line on,
or up to one line, that have so many words. Every window of the first kind marks the line with its smallest hash
as a fingerprint, so two copies of a run always share one (winnowing). Where fingerprints meet at two or more
positions, the matches are extended both ways, window by window, to the first and last line of the run, and each
window is deleted everywhere but at its first position, in the order of document ids and lines.

Lines are compared without white space at their ends; blank lines are skipped, and deleted between deleted
lines. Null and empty texts stay as they are. Rows that agree in id and text are one document and keep the
same lines. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from tributary.llm.common import map_texts, table, written

MIN_WORDS = 50

_WINDOW = StructType([StructField("hash", LongType()), StructField("first", IntegerType()), StructField("last", IntegerType())])


def windows_of(text: str, min_words: int) -> tuple[list[int], list[tuple[int, int, int]]]:
    """The fingerprints of a text, one per marked line, and all windows as (hash, first line, last line)."""
    from xxhash import xxh3_64_intdigest

    lines = [(i, len(line.split()), xxh3_64_intdigest(line.strip())) for i, line in enumerate(text.split("\n"))]
    lines = [line for line in lines if line[1]]
    hashes = b"".join(h.to_bytes(8) for _, _, h in lines)
    spans, marked, end, total = set(), {}, 0, 0
    for start, (_, n, _) in enumerate(lines):
        while end < len(lines) and total < min_words:
            total += lines[end][1]
            end += 1
        if total < min_words:
            break
        inside = [h for _, _, h in lines[start:end]]
        marked[start + inside.index(min(inside))] = min(inside)
        spans.add((start, end))
        total -= n
    # A run may go on for fewer words than a window after its last long line, so windows also end at each line.
    start, total = 0, 0
    for end, (_, n, _) in enumerate(lines, 1):
        total += n
        while total - lines[start][1] >= min_words:
            total -= lines[start][1]
            start += 1
        if total >= min_words:
            spans.add((start, end))
    windows = [(_signed(xxh3_64_intdigest(hashes[8 * a : 8 * b])), lines[a][0], lines[b - 1][0]) for a, b in sorted(spans)]
    return [_signed(h) for h in marked.values()], windows


def _signed(x: int) -> int:
    return (x + 2**63) % 2**64 - 2**63


def without_lines(text: str, windows: Sequence) -> tuple[str, int]:
    """The text without the lines of some windows, and how many lines those were."""
    lines, gone = text.split("\n"), set()
    for w in windows:
        gone.update(range(w["first"], w["last"] + 1))
    for i, line in enumerate(lines):
        # A blank line goes with the deleted line before it if nothing is kept between that and the next.
        if i - 1 in gone and i not in gone and not line.strip():
            after = next((j for j in range(i, len(lines)) if lines[j].strip()), len(lines))
            if after == len(lines) or after in gone:
                gone.add(i)
    return "\n".join(line for i, line in enumerate(lines) if i not in gone), len(gone)


def delete_repeated_runs(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    carry: Sequence[str] | None = None,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Each document's input columns as ``row``, its ``text`` without repeated runs, and ``deleted_lines``."""
    key = F.xxhash64(docs[doc_id], docs[text])
    keyed = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"), key.alias("key"))

    def start():
        def read(texts: list[str]) -> dict[str, list]:
            found = [windows_of(t, min_words) for t in texts]
            return {
                "marks": [m for m, _ in found],
                "windows": [[dict(zip(("hash", "first", "last"), w, strict=True)) for w in ws] for _, ws in found],
            }

        return read

    fields = [StructField("marks", ArrayType(LongType())), StructField("windows", ArrayType(_WINDOW))]
    read = map_texts(keyed, "text", ["doc_id", "key"], fields, start).where(F.size("windows") > 0)
    read = written(read.select("row.doc_id", "row.key", "marks", "windows"), "line-windows")

    marks = read.select("key", F.explode("marks").alias("mark"))
    often = marks.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1")
    touched = marks.join(often, "mark", "left_semi").select("key").distinct()
    windows = read.join(touched, "key", "left_semi").select("doc_id", "key", F.explode("windows").alias("w"))
    place = F.struct("doc_id", "key", F.col("w.first").alias("first"))
    windows = windows.select("key", "w", F.col("w.hash").alias("hash"), place.alias("place"))
    firsts = windows.groupBy("hash").agg(F.min("place").alias("first_place"), F.count("*").alias("n")).where("n > 1")
    later = windows.join(firsts, "hash").where("place > first_place")
    gone = later.groupBy("key").agg(F.collect_set("w").alias("gone"))

    kept = list(docs.columns if carry is None else carry)
    rows = docs.select(F.struct(*(docs[c] for c in kept)).alias("source"), docs[text].alias("text"), key.alias("key"))
    joined = rows.join(gone, "key", "left")

    def delete():
        def run(texts: list[str], gone: list) -> dict[str, list]:
            done = [without_lines(t, g) if g else (t, 0) for t, g in zip(texts, gone, strict=True)]
            return {"text": [t for t, _ in done], "deleted_lines": [n for _, n in done]}

        return run

    fields = [StructField("text", StringType()), StructField("deleted_lines", LongType())]
    found = map_texts(joined, "text", ["source"], fields, delete, beside=["gone"])
    return found.select(F.col("row.source").alias("row"), "text", "deleted_lines")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the runs of lines that an earlier document holds."""
    found = delete_repeated_runs(table(spark, folder, "documents"), carry=["doc_id"])
    return found.select("row.doc_id", "text", "deleted_lines")
