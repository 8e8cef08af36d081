"""Plain text files, read once or watched as a stream, one row per line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Input of one micro-batch, unless a number of files is given: large enough that batches are few, small
# enough that a batch that fails is soon read again.
BATCH_BYTES = 256 * 2**30


def batch_limit(max_files: int | None = None) -> dict[str, str]:
    """Source options that bound a micro-batch by ``max_files`` files, or else by size."""
    return {"maxFilesPerTrigger": str(max_files)} if max_files else {"maxBytesPerTrigger": str(BATCH_BYTES)}


# Lines end at "\n" only; a "\r" inside a line is kept as text.
LINE_SEP = "\n"

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_lines(spark: SparkSession, paths: str | Sequence[str], recursive: bool = True) -> DataFrame:
    """Read every file under ``paths`` once: one row per line, column ``value``.

    Lines are kept exactly as written, without their line break.
    """
    if isinstance(paths, str):
        paths = [paths]
    reader = spark.read.option("lineSep", LINE_SEP)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    # Spark lists up to 10,000 folders in a task each, which takes longer than to read small files.
    limit, tasks = spark.conf.get(LISTING_TASKS), max(200, 4 * spark.sparkContext.defaultParallelism)
    spark.conf.set(LISTING_TASKS, str(min(int(limit), tasks)))
    try:
        return reader.text(list(paths))
    finally:
        spark.conf.set(LISTING_TASKS, limit)


def stream_lines(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
    with_path: bool = False,
) -> DataFrame:
    """Watch ``folder`` and stream the lines of every new file (each file is read once)."""
    reader = spark.readStream.option("lineSep", LINE_SEP).options(**batch_limit(max_files_per_trigger))
    df = reader.text(folder)
    if with_path:
        from pyspark.sql import functions as F

        df = df.withColumn("path", F.input_file_name())
    return df
