"""Jobs over text: ``text_lines`` rows, or plain text files given by path.

Words follow one rule everywhere: Unicode lower-casing, then maximal runs of
ASCII letters, digits and underscore (see :mod:`tributary.functions.text`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.text import render_pair
from tributary.operators.words import (
    approx_distinct_words as _approx_distinct_words,
    distinct_words as _distinct_words,
    running_line_count,
    running_word_count as _running_word_count,
    tokenize as _tokenize,
    top_words as _top_words,
    word_count as _word_count,
)
from tributary.operators.windows import top_n_per_group
from tributary.session import run_dir
from tributary.sinks.files import write_delimited, write_lines
from tributary.sources.files import read_lines
from tributary.sources.kafka import topic_values
from tributary.sources.tables import read_table

RAW_LINES_TOPIC = "raw-lines"  # the topic of short text lines


def _text(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines")


def tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per word occurrence: line_id, pos (1-based) and word."""
    return _tokenize(_text(spark, base_dir), "value", ("line_id",))


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every word over all lines."""
    return _word_count(_text(spark, base_dir))


def word_count_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every word per input file (path)."""
    return _word_count(_text(spark, base_dir), "value", ("path",)).select("path", "word", "count")


def file_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten words that set each file apart: frequent in it and rare in the others.

    A word's score is its count in the file times ln(files / files that hold it), so a word of every file is never
    a keyword.
    """
    return keywords(_text(spark, base_dir), "path")


def keywords(lines: DataFrame, by: str, text: str = "value", n: int = 10) -> DataFrame:
    """The ``n`` highest-scoring words of each group of lines: (``by``, rank, word, count, score)."""
    counts = _word_count(lines, text, (by,))
    holding = counts.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
    groups = lines.select(by).distinct().agg(F.count(F.lit(1)).alias("groups"))
    score = F.round(F.col("count") * F.log(F.col("groups") / F.col("holding")), 6)
    scored = counts.join(holding, "word").crossJoin(F.broadcast(groups)).withColumn("score", score)
    return top_n_per_group(scored.where("score > 0"), [by], "score", "word", n).select(by, "rank", "word", "count", "score")


def top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent words, count descending then word ascending."""
    return _top_words(_text(spark, base_dir), 10)


def distinct_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total word occurrences and distinct words."""
    return _distinct_words(_text(spark, base_dir))


def approx_distinct_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """HLL-sketch estimate of the distinct words (0.8% standard error)."""
    return _approx_distinct_words(_text(spark, base_dir))


def running_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word occurrence with its word's running count, in (line_id, pos) order."""
    return _running_word_count(_text(spark, base_dir))


def running_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each whole non-null line keyed by itself with a running sum of 1s, in line_id order."""
    return running_line_count(_text(spark, base_dir), "value", "line_id")


def text_sink(spark: SparkSession, base_dir: str, label: str | None = None) -> DataFrame:
    """Final word counts rendered as ``(word,count)`` lines and written as text; returns the lines."""
    path = run_dir(spark, "text_sink")
    lines = _word_count(_text(spark, base_dir)).select(render_pair("word", "count", label).alias("line"))
    write_lines(lines, path, "line")
    return read_lines(spark, path).select(F.col("value").alias("line"))


def union_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of every text file and every raw-lines record, duplicates and nulls kept, with their source."""
    files = _text(spark, base_dir).select(F.lit("file").alias("source"), "value")
    records = topic_values(read_table(spark, base_dir, "topic_records"), RAW_LINES_TOPIC).select(
        F.lit("topic").alias("source"), "value"
    )
    return files.unionByName(records)


# --- jobs over text files ----------------------------------------------------------------------

def scan_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Every line of every file under ``paths``, read once, unchanged."""
    return read_lines(spark, paths)


def batch_word_count(spark: SparkSession, input_paths: str | Sequence[str], output_path: str) -> DataFrame:
    """Count the words of all input files in one pass and write ``word count`` lines to one file.

    Returns the counts read back from the written file.
    """
    counts = _word_count(read_lines(spark, input_paths))
    write_delimited(counts, output_path, ["word", "count"], " ", single_file=True)
    return (
        read_lines(spark, output_path)
        .select(F.split("value", " ", 2).alias("p"))
        .select(F.get("p", 0).alias("word"), F.get("p", 1).cast("long").alias("count"))
    )


# --- the same results in plain SQL over the raw tables --------------------------------------

_WORDS_SQL = """
  words AS (SELECT line_id, path, UNNEST(regexp_extract_all(lower(value), '[a-z0-9_]+')) AS word
            FROM text_lines WHERE value IS NOT NULL)
"""

TOKENIZE_SQL = """
SELECT line_id, CAST(generate_subscripts(w, 1) AS INTEGER) AS pos, UNNEST(w) AS word
FROM (SELECT line_id, regexp_extract_all(lower(value), '[a-z0-9_]+') AS w FROM text_lines WHERE value IS NOT NULL)
"""

WORD_COUNT_SQL = "WITH " + _WORDS_SQL + "SELECT word, count(*) AS count FROM words GROUP BY word"

WORD_COUNT_PER_FILE_SQL = "WITH " + _WORDS_SQL + "SELECT path, word, count(*) AS count FROM words GROUP BY path, word"

FILE_KEYWORDS_SQL = """
WITH words AS (SELECT path, unnest(regexp_extract_all(lower(value), '[a-z0-9_]+')) AS word FROM text_lines),
  counts AS (SELECT path, word, count(*) AS count FROM words GROUP BY path, word),
  scored AS (SELECT *, round(count * ln((SELECT count(DISTINCT path) FROM text_lines)::DOUBLE / count(*) OVER (PARTITION BY word)), 6) AS score
             FROM counts),
  ranked AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS rank FROM scored WHERE score > 0)
SELECT path, rank::INTEGER AS rank, word, count, score FROM ranked WHERE rank <= 10
"""

TOP_WORDS_SQL = (
    "WITH " + _WORDS_SQL
    + """SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
    FROM (SELECT word, count(*) AS count FROM words GROUP BY word) ORDER BY count DESC, word LIMIT 10"""
)

DISTINCT_WORDS_SQL = "WITH " + _WORDS_SQL + "SELECT count(*) AS n_words, count(DISTINCT word) AS n_distinct FROM words"

RUNNING_WORD_COUNT_SQL = (
    "SELECT line_id, pos, word, row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS count FROM ("
    + TOKENIZE_SQL
    + ")"
)

RUNNING_REDUCE_SQL = """
SELECT line_id, value AS line, row_number() OVER (PARTITION BY value ORDER BY line_id) AS count
FROM text_lines WHERE value IS NOT NULL
"""

TEXT_SINK_SQL = (
    "WITH " + _WORDS_SQL + "SELECT '(' || word || ',' || count(*) || ')' AS line FROM words GROUP BY word"
)

