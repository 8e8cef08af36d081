"""Exact histogram of encoded lengths, and what it says about every context limit.

Documents are encoded once and counted by length. Sums over the histogram then answer, for any limit, how
many documents and tokens fit, how many tokens remain after truncation, and every quantile. Null and empty
texts have length 0. An empty table gives an empty histogram.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from tributary.llm.common import map_texts, table
from tributary.llm.tokens import byte_bpe, encode


def encoded_lengths(docs: DataFrame, *, text: str = "text", carry=None, tokenizers: str | None = None) -> DataFrame:
    """Each document's input columns as ``row`` and its number of tokens."""

    def start():
        encoding = byte_bpe(tokenizers)
        return lambda texts: {"n_tokens": [len(encode(encoding, t)) for t in texts]}

    return map_texts(docs, text, carry, [StructField("n_tokens", LongType())], start)


def length_histogram(lengths: DataFrame, n_tokens: str = "n_tokens") -> DataFrame:
    """Per length: the documents of that length, and totals for a context limit of that length.

    ``longer`` counts documents above the limit, ``kept_tokens`` the tokens left when each is truncated to
    it, ``quantile`` the share of documents that fit. The rows to sum are distinct lengths, never more than
    the longest document has tokens.
    """
    counts = lengths.groupBy(F.col(n_tokens).alias("n_tokens")).agg(F.count("*").alias("documents"))
    upto = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    fits, fit_tokens = F.sum("documents").over(upto), F.sum(F.col("documents") * F.col("n_tokens")).over(upto)
    longer = F.sum("documents").over(every) - fits
    return counts.select(
        "n_tokens",
        "documents",
        fits.alias("fitting"),
        longer.alias("longer"),
        (fit_tokens + longer * F.col("n_tokens")).alias("kept_tokens"),
        F.sum(F.col("documents") * F.col("n_tokens")).over(every).alias("total_tokens"),
        (fits / (fits + longer)).alias("quantile"),
    )


def at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """Documents that fit and tokens kept for any context limits, whether or not a document has that length."""
    wanted = F.explode(F.array(*(F.lit(int(x)).cast("long") for x in limits)))
    fits = F.col("n_tokens") <= F.col("context_limit")
    return (
        histogram.select("n_tokens", "documents", wanted.alias("context_limit"))
        .groupBy("context_limit")
        .agg(
            F.coalesce(F.sum(F.when(fits, F.col("documents"))), F.lit(0)).alias("fitting"),
            F.sum(F.least("n_tokens", "context_limit") * F.col("documents")).alias("kept_tokens"),
        )
    )


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """The histogram of all documents' lengths in byte-level BPE tokens."""
    return length_histogram(encoded_lengths(table(spark, folder, "documents").select("text"), carry=[]))
