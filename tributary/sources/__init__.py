"""Readers: Parquet tables, plain text files and message-log records."""

from tributary.sources.tables import SCHEMAS, read_table
from tributary.sources.files import read_lines, stream_lines
from tributary.sources.kafka import decode_records, read_topic, stream_topic, topic_values

__all__ = [
    "SCHEMAS",
    "read_table",
    "read_lines",
    "stream_lines",
    "decode_records",
    "read_topic",
    "stream_topic",
    "topic_values",
]
