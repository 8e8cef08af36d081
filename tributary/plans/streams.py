"""Streaming jobs run to completion over the given tables.

Each job streams a table's Parquet files as its source (landed message-log
records are in the shape of Spark's Kafka source, so a live topic from
:func:`tributary.sources.kafka.stream_topic` drops in unchanged), runs with an
``availableNow`` trigger, and returns what its sink holds afterwards. Output
and checkpoint go to the folder ``out``, where a later run goes on with what is
new, or by default to a fresh folder below the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.plans.logins import FIELDS as LOGIN_FIELDS
from tributary.session import run_dir
from tributary.sinks.records import LOAD_ROW_SEP
from tributary.sources.kafka import decode_records, utf8_text
from tributary.sources.tables import stream_table
from tributary.streaming.jobs import (
    disk_state,
    land,
    load_batches,
    loaded_records,
    merge_new_rows,
    read_current,
    read_loaded,
    running_line_counts,
    upsert_changes,
    wait,
)

RAW_LINES_TOPIC = "raw-lines"  # the topic of short text lines
ONCE = {"availableNow": True}


def topic_landing(spark: SparkSession, base_dir: str, trigger: dict | None = None, out: str | None = None) -> DataFrame:
    """Land every record with its coordinates and decoded key and value (append, resumable)."""
    out = out or run_dir(spark, "topic_landing")
    rows = decode_records(stream_table(spark, base_dir, "topic_records")).select(
        "topic", "partition", "offset", "key", "value"
    )
    wait(land(rows, f"{out}/table", f"{out}/checkpoint", trigger or ONCE))
    return spark.read.parquet(f"{out}/table")


def topic_exactly_once_landing(spark: SparkSession, base_dir: str, trigger: dict | None = None, out: str | None = None) -> DataFrame:
    """Land records merged on (topic, partition, offset): each coordinate once, reruns add nothing."""
    out = out or run_dir(spark, "topic_exactly_once_landing")
    rows = decode_records(stream_table(spark, base_dir, "topic_records"))
    keys = ["topic", "partition", "offset"]
    wait(merge_new_rows(rows, keys, f"{out}/table", f"{out}/checkpoint", trigger or ONCE, growing="offset"))
    return spark.read.parquet(f"{out}/table").select("topic", "partition", "offset", "timestamp", "key", "value")


def kafka_resumable_line_count(spark: SparkSession, base_dir: str, trigger: dict | None = None, out: str | None = None) -> DataFrame:
    """Running count of each whole value of the raw-lines topic, state on disk, resumable."""
    out = out or run_dir(spark, "kafka_resumable_line_count")
    recs = stream_table(spark, base_dir, "topic_records")
    values = recs.filter(F.col("topic") == RAW_LINES_TOPIC).select(utf8_text("value").alias("value"))
    counts = running_line_counts(values)
    with disk_state(spark):
        query = land(counts, f"{out}/table", f"{out}/checkpoint", trigger or ONCE)
    wait(query)
    return spark.read.parquet(f"{out}/table")


def kafka_to_warehouse(spark: SparkSession, base_dir: str, trigger: dict | None = None, out: str | None = None) -> DataFrame:
    """Load the raw-lines values batch by batch in the stream-load format; returns the loaded table."""
    out = out or run_dir(spark, "kafka_to_warehouse")
    recs = stream_table(spark, base_dir, "topic_records")
    values = recs.filter(F.col("topic") == RAW_LINES_TOPIC).select(utf8_text("value").alias("value"))
    wait(load_batches(values, ["value"], f"{out}/loads", f"{out}/checkpoint", trigger or ONCE))
    return read_loaded(spark, f"{out}/loads", ["value"])


def warehouse_load(spark: SparkSession, base_dir: str, trigger: dict | None = None, out: str | None = None) -> DataFrame:
    """Load every login row in the stream-load format; returns each loaded record (0x02 included)."""
    out = out or run_dir(spark, "warehouse_load")
    logins = stream_table(spark, base_dir, "login_events")
    wait(load_batches(logins, LOGIN_FIELDS, f"{out}/loads", f"{out}/checkpoint", trigger or ONCE))
    return loaded_records(spark, f"{out}/loads").select(F.concat("value", F.lit(LOAD_ROW_SEP)).alias("record"))


def resumable_count(spark: SparkSession, base_dir: str, trigger: dict | None = None, out: str | None = None) -> DataFrame:
    """Clicks per URL as a resumable stream, kept current in an upserted table."""
    out = out or run_dir(spark, "resumable_count")
    clicks = stream_table(spark, base_dir, "page_views")
    counts = clicks.groupBy("url").agg(F.count(F.lit(1)).alias("count"))
    wait(upsert_changes(counts, ["url"], f"{out}/table", f"{out}/checkpoint", trigger or ONCE))
    return read_current(spark, f"{out}/table", ["url"])
