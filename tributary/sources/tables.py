"""Parquet tables of raw events, with fixed schemas.

Every job reads its input through :func:`read_table`, so the schema is declared
once and never inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tributary.sources.files import batch_limit

SCHEMAS: dict[str, T.StructType] = {
    # one click on a web page; seq is the delivery order
    "page_views": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("user", T.StringType()),
            T.StructField("url", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
        ]
    ),
    # one login attempt
    "login_events": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("user_id", T.StringType()),
            T.StructField("ip", T.StringType()),
            T.StructField("event_type", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
        ]
    ),
    # one raw "id,ts,vc" line from a water-level sensor
    "sensor_lines": T.StructType(
        [T.StructField("seq", T.LongType()), T.StructField("line", T.StringType())]
    ),
    # the same, from an export that was checked before delivery
    "sensor_export": T.StructType(
        [T.StructField("seq", T.LongType()), T.StructField("line", T.StringType())]
    ),
    # one line of a plain text file
    "text_lines": T.StructType(
        [
            T.StructField("line_id", T.LongType()),
            T.StructField("path", T.StringType()),
            T.StructField("value", T.StringType()),
        ]
    ),
    # one landed message-log record, in the shape of Spark's Kafka source
    "topic_records": T.StructType(
        [
            T.StructField("key", T.BinaryType()),
            T.StructField("value", T.BinaryType()),
            T.StructField("topic", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("timestamp", T.TimestampType()),
            T.StructField("timestampType", T.IntegerType()),
        ]
    ),
    # one ';'-delimited list of item ids
    "id_lists": T.StructType(
        [T.StructField("list_id", T.LongType()), T.StructField("items", T.StringType())]
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of its Parquet files (new files are picked up as they land).

    A table stored as a single file is watched through a glob matching only
    that file, since the streaming file source lists folders.
    """
    path = table_path(base_dir, name)
    if _is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(SCHEMAS[name]).options(**batch_limit(max_files_per_trigger)).parquet(path)
