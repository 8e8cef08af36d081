"""Streaming jobs over watched folders of text files (and topics merged into them).

Each job takes the watched folder, an output folder and an optional trigger;
it keeps its checkpoint under ``<output>/checkpoint`` so a restart on the same
output resumes where it stopped. With the default ``availableNow`` trigger the
job reads every file present, then stops; with a processing-time trigger it
keeps watching for new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.text import words
from tributary.sources.files import stream_lines
from tributary.sources.kafka import utf8_text
from tributary.streaming.jobs import (
    land,
    read_current,
    running_line_counts,
    running_word_counts,
    upsert_changes,
    wait,
    write_counts_and_lines,
)

ONCE = {"availableNow": True}


def _lines(spark: SparkSession, folder: str, max_files: int | None) -> DataFrame:
    return stream_lines(spark, folder, max_files_per_trigger=max_files).select("value")


def watch_lines(spark: SparkSession, folder: str, out: str, trigger: dict | None = None, max_files: int | None = None) -> DataFrame:
    """Stream the lines of every file that appears in ``folder`` into a table; returns the table."""
    wait(land(_lines(spark, folder, max_files), f"{out}/table", f"{out}/checkpoint", trigger or ONCE))
    return spark.read.parquet(f"{out}/table")


def watch_word_counts(spark: SparkSession, folder: str, out: str, trigger: dict | None = None, max_files: int | None = None) -> DataFrame:
    """Running count of every word occurrence of the watched files, also written as ``(word,count)`` lines."""
    counts = running_word_counts(_lines(spark, folder, max_files))
    wait(write_counts_and_lines(counts, out, f"{out}/checkpoint", "word", trigger or ONCE))
    return spark.read.parquet(f"{out}/rows").select("word", "count")


def watch_line_counts(spark: SparkSession, folder: str, out: str, trigger: dict | None = None, max_files: int | None = None) -> DataFrame:
    """Running count of every whole line of the watched files, resumable, exactly-once output.

    To save state every second, pass ``{"processingTime": "1 second"}`` as the trigger.
    """
    counts = running_line_counts(_lines(spark, folder, max_files))
    wait(land(counts, f"{out}/table", f"{out}/checkpoint", trigger or ONCE))
    return spark.read.parquet(f"{out}/table")


def word_totals(lines: DataFrame, text: str = "value") -> DataFrame:
    """Streaming aggregate of the current count of every word."""
    return lines.select(F.explode(words(text)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def upsert_word_counts(spark: SparkSession, folder: str, out: str, trigger: dict | None = None, max_files: int | None = None) -> DataFrame:
    """Keep a table of current word counts, upserting each batch's changed words; returns the table."""
    counts = word_totals(_lines(spark, folder, max_files))
    wait(upsert_changes(counts, ["word"], f"{out}/table", f"{out}/checkpoint", trigger or ONCE))
    return read_current(spark, f"{out}/table", ["word"])


def merged_lines(files: DataFrame, records: DataFrame, topic: str) -> DataFrame:
    """Lines of watched files (source ``file``) and decoded values of ``topic`` (source ``topic``)."""
    topic_rows = records.filter(F.col("topic") == topic).select(
        F.lit("topic").alias("source"), utf8_text("value").alias("value")
    )
    return files.select(F.lit("file").alias("source"), "value").unionByName(topic_rows)


def watch_union(spark: SparkSession, folder: str, records: DataFrame, topic: str, out: str, trigger: dict | None = None) -> DataFrame:
    """Merge the watched folder's lines and a topic stream into one stream of lines; returns the landed table."""
    merged = merged_lines(_lines(spark, folder, None), records, topic)
    wait(land(merged, f"{out}/table", f"{out}/checkpoint", trigger or ONCE))
    return spark.read.parquet(f"{out}/table")


def watch_mixed_word_counts(spark: SparkSession, folder: str, records: DataFrame, topic: str, out: str, trigger: dict | None = None) -> DataFrame:
    """Word counts over the watched folder's lines and a topic's values (nulls skipped), kept current."""
    merged = merged_lines(_lines(spark, folder, None), records, topic)
    counts = word_totals(merged)
    wait(upsert_changes(counts, ["word"], f"{out}/table", f"{out}/checkpoint", trigger or ONCE))
    return read_current(spark, f"{out}/table", ["word"])
