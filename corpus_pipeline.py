"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept: (spark, documents, folder of the tables) -> DataFrame. All but
the last return the columns of documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import table, written
from tributary.llm.decontamination import find_passages
from tributary.llm.jaccard_join import near_duplicates, text_key
from tributary.llm.line_dedup import delete_repeated_runs
from tributary.llm.packing import pack
from tributary.llm.toxicity import THRESHOLD, held_out, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    labels = table(spark, folder, "labels")
    scored = score_toxicity(docs, labels.where(~held_out(labels["doc_id"])))
    return scored.where(F.col("score") < THRESHOLD).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that earlier ones hold; those with nothing else are gone."""
    found = delete_repeated_runs(docs).where((F.col("deleted_lines") == 0) | (F.trim("text") != ""))
    changed = {
        "text": F.when(F.col("deleted_lines") > 0, F.col("text")).otherwise(F.col("row.text")).alias("text"),
        "n_chars": F.when(F.col("deleted_lines") > 0, F.length("text").cast("long")).otherwise(F.col("row.n_chars")).alias("n_chars"),
    }
    return found.select(*(changed.get(c, F.col(f"row.{c}").alias(c)) for c in docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, and one of equal rows.

    Rows that share an id but not a text are documents of their own.
    """
    dropped = near_duplicates(docs).where("doc_id != component_id").select("doc_id", "text_key").distinct()
    left = docs.withColumn("text_key", text_key(F.col("text"))).join(dropped, ["doc_id", "text_key"], "left_anti")
    return left.dropDuplicates(["doc_id", "text_key"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return find_passages(docs, table(spark, folder, "benchmark")).where(F.size("items") == 0).select("row.*")


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of equal length, one row per piece."""
    pieces = pack(docs, carry=["doc_id"])
    return pieces.select("row.doc_id", *(c for c in pieces.columns if c != "row"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
