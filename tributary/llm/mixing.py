"""Mix the sources of a corpus to target weights by entropy balancing.

Each source has a target, a number of words that the mix should take from it. Among all rates (expected copies of
each document) that meet the targets, entropy balancing finds those that change the documents least, by relative
entropy: every document of a source gets the rate ``exp(tilt * size)``, at most ``max_copies``. Newton's method on
the convex dual finds the tilt of each source; a step is one aggregate over the numbers of documents of each size.

Rates become whole copies in order of size, so that the copies taken up to any document stay within half a copy of
the sum of their rates. At the end the copies of one document a source may change, if that brings the source nearer
to its target. Sums are exact and documents are ordered by their content, so reruns give the same copies.

Null texts have no words; documents without words keep one copy, which takes nothing. Null is a source of its own.
Repeated rows are documents of their own. An empty table gives an empty mix. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.common import table, written
from tributary.operators.ordered import Running, keyed_scan, null_safe_key

MAX_COPIES = 3
#: Rates are summed as whole numbers of this part of a copy, so that the order of a sum does not matter.
UNIT = 2**20


def count_words(text: Column) -> Column:
    """The number of runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, source: str = "source", cycle: int = 3) -> Column:
    """Weights 1 to ``cycle``, repeating over the sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last()))
    return ((place - 1) % cycle + 1).cast("long")


def share_targets(sources: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Share all words of ``sources`` (``source_size``, ``weight``) by weight, as ``target``.

    No target is above ``max_copies`` times its source; what it would have had beyond is shared by the others. One
    task sorts the table, which holds a row for each source.
    """
    most = F.col("source_size") * max_copies
    # In this order the sources at their limit come first. The words left per weight after each prefix rise up to the
    # last of them and fall from there on, so the largest value is the level that the others share.
    order = Window.orderBy(most / F.col("weight"), "source_size", "weight")
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    all_rows = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(all_rows) - F.coalesce(F.sum(most).over(earlier), F.lit(0))
    levels = sources.withColumn("level", left / F.sum("weight").over(later))
    shared = F.max("level").over(Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.select(*sources.columns, F.least(most.cast("double"), shared * F.col("weight")).alias("target"))


def solve_tilts(bins: DataFrame, sources: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """The tilt of each source, as (``key``, ``tilt``).

    ``bins`` counts the documents of each ``key`` and ``size`` (``n``); ``sources`` holds the ``key``, ``source_size``
    and ``target`` of each source. A Newton step that leaves the interval known to hold the answer is replaced by
    the middle of that interval.
    """
    size, target, tilt = F.col("source_size"), F.col("target"), F.col("tilt")
    # A word more or less a document changes rates by exp(tilt) at least, so these bounds hold for any sizes.
    duals = sources.where("source_size > 0").select(
        "key",
        "target",
        F.when(target < size, F.log(target / size)).otherwise(0.0).alias("low"),
        F.when(target > size, F.log(F.lit(float(max_copies)))).otherwise(0.0).alias("high"),
    )
    start = F.when(F.col("target") >= size * max_copies, F.col("high")).otherwise(0.0)
    duals = duals.join(sources.select("key", "source_size"), "key").select(*duals.columns, start.alias("tilt"), F.lit(False).alias("done"))
    while True:
        duals = written(duals, "tilts")
        if not duals.where("NOT done").limit(1).count():
            return duals.select("key", "tilt")
        rate = F.exp(tilt * F.col("size"))
        words = (F.col("n") * F.col("size")).cast("double")
        # As decimals, since the sum of doubles depends on their order.
        taken = F.sum((words * F.least(rate, F.lit(float(max_copies)))).cast("decimal(38,6)")).cast("double")
        slope = F.sum(F.when(rate < max_copies, words * F.col("size") * rate).otherwise(0.0).cast("decimal(38,6)")).cast("double")
        sums = bins.where("size > 0").join(duals, "key").groupBy(*duals.columns).agg(taken.alias("taken"), slope.alias("slope"))
        near = F.abs(F.col("taken") - target) <= F.greatest(F.lit(0.5), target * 1e-9)
        bounds = sums.withColumn("near", near).withColumns(
            {
                "low": F.when(F.col("taken") < target, tilt).otherwise(F.col("low")),
                "high": F.when(F.col("taken") > target, tilt).otherwise(F.col("high")),
            }
        )
        # The sums are nearly exponential in the tilt, so the step is taken on their logarithm.
        step = tilt - F.try_divide(F.col("taken") * F.log(F.col("taken") / target), F.col("slope"))
        middle = (F.col("low") + F.col("high")) / 2
        after = F.when(step.between(F.col("low"), F.col("high")), step).otherwise(middle)
        done = F.col("done") | F.col("near") | (after == tilt)
        duals = bounds.select("key", "target", "low", "high", F.when(done, tilt).otherwise(after).alias("tilt"), done.alias("done"))


def balance(
    docs: DataFrame,
    weights: Column | None = None,
    *,
    text: str = "text",
    source: str = "source",
    carry: Sequence[str] | None = None,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """How many copies of each document the mix takes.

    ``weights`` is a column over a table of the sources, with one row for each and its name in ``source``; by default
    :func:`cyclic_weights`. Columns: ``row`` (the input columns in ``carry``, all if None), ``size`` in words,
    ``source_size``, ``target`` (both of the document's source, in words) and ``copies``.
    """
    row = F.struct(*(docs[c] for c in (docs.columns if carry is None else carry)))
    sized = docs.select(row.alias("row"), docs[source].alias("source"), count_words(docs[text]).alias("size"))
    sized = written(sized.withColumn("mark", F.xxhash64("row")), "sizes")
    sized = sized.withColumn("key", null_safe_key(sized, ["source"]))
    bins = written(sized.groupBy("key", "source", "size").agg(F.count("*").alias("n")), "bins")
    totals = bins.groupBy("key", "source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    weighted = totals.withColumn("weight", cyclic_weights(totals) if weights is None else weights)
    sources = written(share_targets(weighted, max_copies), "targets")
    tilts = solve_tilts(bins, sources, max_copies)

    rated = sized.join(sources.join(tilts, "key", "left").drop("source", "weight"), "key")
    rate = F.least(F.exp(F.coalesce("tilt", F.lit(0.0)) * F.col("size")), F.lit(float(max_copies)))
    rated = rated.withColumn("units", F.round(rate * UNIT).cast("long"))
    summed = keyed_scan(
        rated, ["source"], ["size", "mark"], ["size", "mark"], running={"upto": Running(F.col("units"))}, position="place"
    )
    whole = lambda units: F.expr(f"({units} + {UNIT // 2}) div {UNIT}")
    rounded = written(summed.withColumn("copies", whole("upto") - whole("(upto - units)")), "copies")

    # What is left of each target, and the one document whose copies can make up most of it.
    missing = rounded.groupBy("key").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("missing"))
    more = F.greatest(-F.col("copies"), F.least(F.round(F.col("missing") / F.col("size")).cast("long"), max_copies - F.col("copies")))
    changes = rounded.where("size > 0").join(missing, "key").withColumn("more", more)
    rest = F.abs(F.col("missing") - F.col("more") * F.col("size"))
    best = changes.groupBy("key").agg(F.min_by(F.struct("place", "more"), F.struct(rest, "place")).alias("change"))
    best = best.select("key", "change.place", "change.more")
    return rounded.join(best, ["key", "place"], "left").select(
        "row", "size", "source_size", "target", (F.col("copies") + F.coalesce("more", F.lit(0))).alias("copies")
    )


def repeat_documents(balanced: DataFrame) -> DataFrame:
    """The mix itself: the rows of :func:`balance`, each as often as it has copies."""
    return balanced.where("copies > 0").select("row.*", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, the size and target of its source, and the words that the mix takes of it."""
    mix = balance(table(spark, folder, "documents"), carry=["doc_id"])
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mix.select("row.doc_id", "size", "source_size", "target", taken, "copies")
