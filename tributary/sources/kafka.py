"""Message-log records in the shape of Spark's Kafka source.

``key`` and ``value`` arrive as bytes; :func:`decode_records` turns them into
text, replacing each ill-formed UTF-8 sequence with U+FFFD. The same functions
work on a live Kafka stream (:func:`read_topic`, :func:`stream_topic`, which need
the spark-sql-kafka package on the classpath) and on records already landed as
files in that shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def utf8_text(col: Column | str) -> Column:
    """Decode bytes as UTF-8 text; each ill-formed byte sequence becomes U+FFFD; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def decode_records(df: DataFrame) -> DataFrame:
    """Record coordinates with decoded key and value."""
    return df.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
    )


def topic_values(df: DataFrame, topic: str | None = None) -> DataFrame:
    """The decoded values of one topic's records (all records if ``topic`` is None)."""
    if topic is not None:
        df = df.filter(F.col("topic") == topic)
    return df.select(utf8_text("value").alias("value"))


def read_topic(spark: SparkSession, brokers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """Read a Kafka topic once, from ``starting`` offsets to the latest."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )


def stream_topic(spark: SparkSession, brokers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """Stream a Kafka topic from ``starting`` offsets, without event time."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
