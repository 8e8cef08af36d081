"""Connected components of links between documents or vectors."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import written


def spanning_links(links: DataFrame) -> DataFrame:
    """Links (a, b) that connect the same nodes, without the cycles that one task sees.

    Each task keeps at most one link per node it has seen, so a dense group shrinks before any shuffle.
    """

    def forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while (p := parent.setdefault(x, x)) != x:
                parent[x] = parent[p]
                x = p
            return x

        for batch in batches:
            for a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                a, b = root(a), root(b)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            if len(parent) > 2_000_000:
                yield _links(parent, root)
                parent.clear()
        yield _links(parent, root)

    return links.select("a", "b").mapInArrow(forest, "a long, b long")


def _links(parent: dict[int, int], root) -> pa.RecordBatch:
    pairs = [(x, r) for x in list(parent) if (r := root(x)) != x]
    return pa.RecordBatch.from_arrays([pa.array([x for x, _ in pairs], pa.int64()), pa.array([r for _, r in pairs], pa.int64())], ["a", "b"])


def components(links: DataFrame, sparse: bool = False) -> DataFrame:
    """Each linked node and the smallest node it can reach: (node, component). Links are longs (a, b).

    ``sparse`` says that the links hold few cycles, so that thinning them first would not pay.

    Alternates two steps until nothing changes: every node links its larger neighbours, then its smaller ones,
    to the smallest node around it. Rounds grow with the logarithm of the nodes, and each is written to the
    shared folder.
    """
    pairs = links.select("a", "b") if sparse else spanning_links(links)
    pairs = written(pairs.where("a != b").distinct(), "links")
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # Larger neighbours go to the smallest node around ...
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # ... and so do the smaller ones, the node itself included.
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(down, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        after = written(small, "links")
        # Done when every linked node has one smaller neighbour, which has none itself.
        linked = after.groupBy("a").agg(F.count("*").alias("n"))
        unfinished = linked.where("n > 1")
        chained = after.join(linked.select(F.col("a").alias("b")), "b", "left_semi")
        more = unfinished.select("a").union(chained.select("a")).limit(1).count()
        if not more:
            # The smallest node of each component leads to itself.
            return after.select("a", "b").union(after.select("b", "b")).distinct().toDF("node", "component")
        pairs = after
