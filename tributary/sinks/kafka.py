"""Publishing rows as string key/value records to a Kafka topic (at-least-once).

Needs the spark-sql-kafka package on the classpath.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_topic_records(df: DataFrame, key: Column | str | None, value: Column | str) -> DataFrame:
    """(key, value) string columns in the shape Kafka's sink expects."""
    k = F.lit(None).cast("string") if key is None else (F.col(key) if isinstance(key, str) else key)
    v = F.col(value) if isinstance(value, str) else value
    return df.select(k.cast("string").alias("key"), v.cast("string").alias("value"))


def publish(records: DataFrame, brokers: str, topic: str) -> None:
    """Send every (key, value) row of a table to ``topic``."""
    (
        records.write.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .save()
    )


def publish_stream(records: DataFrame, brokers: str, topic: str, checkpoint: str, trigger: dict | None = None):
    """Continuously send a stream's (key, value) rows to ``topic``; returns the running query."""
    w = (
        records.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        w = w.trigger(**trigger)
    return w.start()
