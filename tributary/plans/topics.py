"""Jobs over message-log records in the landed shape of Spark's Kafka source.

``topic_records`` rows carry ``key``/``value`` bytes and their log coordinates
(topic, partition, offset). Text is decoded as UTF-8 with each ill-formed
byte sequence replaced by U+FFFD; nothing is trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.sources.kafka import decode_records, topic_values, utf8_text
from tributary.sources.tables import read_table

RAW_LINES_TOPIC = "raw-lines"  # the topic of short text lines


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_records")


def kafka_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The decoded values of the raw-lines topic, one row per landed record."""
    return topic_values(_records(spark, base_dir), RAW_LINES_TOPIC)


def topic_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last record of every key in each partition; keys whose last value is null are deleted.

    Keys are compared as bytes and decoded afterwards.
    """
    last = F.max(F.struct("offset", "timestamp", "value")).alias("last")
    kept = _records(spark, base_dir).filter("key IS NOT NULL").groupBy("topic", "partition", "key").agg(last)
    return kept.filter("last.value IS NOT NULL").select(
        "topic", "partition", "last.offset", "last.timestamp",
        utf8_text("key").alias("key"), utf8_text("last.value").alias("value"),
    )


def relay_records(records: DataFrame, topic: str = RAW_LINES_TOPIC) -> DataFrame:
    """Records of ``topic`` as they are republished: source coordinates and the value as text."""
    return records.filter(F.col("topic") == topic).select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        utf8_text("value").alias("value"),
    )


def kafka_topic_relay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw-lines record as republished to a second topic (null key, value as text)."""
    return relay_records(_records(spark, base_dir))
