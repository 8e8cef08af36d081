"""Text output: one line per row, in parallel part files or in exactly one file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.sinks.records import delimited_record


def write_lines(df: DataFrame, path: str, line: Column | str = "value", single_file: bool = False) -> str:
    """Write one text line per row under ``path`` (newline-separated, no header, no quoting).

    ``single_file`` funnels the rows through one writer task to produce exactly
    one part file; the rows are still computed in parallel before that last
    exchange. Returns ``path``.
    """
    col = F.col(line) if isinstance(line, str) else line
    out = df.select(col.alias("value"))
    if single_file:
        out = out.repartition(1)
    out.write.mode("errorifexists").option("lineSep", "\n").text(path)
    return path


def write_delimited(df: DataFrame, path: str, cols: list[str], sep: str = " ", single_file: bool = False) -> str:
    """Headerless delimited rows (fields joined by ``sep``, rows by a newline) into ``path``."""
    return write_lines(df, path, delimited_record(cols, sep, ""), single_file=single_file)


def write_by_channel(df: DataFrame, path: str, channel: str = "channel") -> str:
    """Write each channel's rows to its own folder ``path/<channel>=<name>`` in one pass."""
    df.write.mode("errorifexists").partitionBy(channel).parquet(path)
    return path


def part_folders(spark: SparkSession, path: str, complete: bool = False) -> list[str]:
    """The sub-folders of ``path`` that hold output (none if ``path`` does not exist).

    ``complete`` leaves out those whose writing has not ended.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if complete and not fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            continue
        if st.isDirectory() and not name.startswith(("_", ".")):
            out.append(f"{path.rstrip('/')}/{name}")
    return sorted(out)
