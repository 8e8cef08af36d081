"""Groups of nodes that links connect, directly or through other nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.session import run_dir


def connected(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Every linked node with the smallest node of its group: (``node``, ``component``).

    Nodes may be of any type with an order, such as texts or structs; null links nothing. Each round points the
    neighbours of a node to the smallest node among them, first the larger ones and then the smaller ones, which keeps
    groups connected and makes them flat in a number of rounds that grows with the logarithm of their size. Rounds are
    written to the shared folder, so a lost executor repeats one round at most.
    """
    spark, out = links.sparkSession, run_dir(links.sparkSession, "components")

    def stored(pairs: DataFrame, round_: int) -> DataFrame:
        path = f"{out}/round={round_}"
        pairs.write.parquet(path)
        return spark.read.schema(pairs.schema).parquet(path)

    def state(pairs: DataFrame):
        return pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()

    # Every pair points from the larger node to the smaller one.
    ends = F.greatest(a, b).alias("node"), F.least(a, b).alias("to")
    pairs = stored(links.where(F.col(a) != F.col(b)).select(*ends).distinct(), 0)
    before, round_ = None, 0
    while (now := state(pairs)) != before:
        before, round_ = now, round_ + 1
        # Larger neighbours go to the smallest node around, which is below the node if it points anywhere.
        lowest = pairs.groupBy("node").agg(F.min("to").alias("lowest"))
        up = pairs.join(lowest.withColumnRenamed("node", "to"), "to", "left")
        up = up.select("node", F.coalesce("lowest", "to").alias("to")).distinct()
        # So do the node itself and its smaller neighbours.
        lowest = up.groupBy("node").agg(F.min("to").alias("lowest"))
        down = up.join(lowest, "node").select(F.explode(F.array("node", "to")).alias("node"), F.col("lowest").alias("to"))
        pairs = stored(down.where("node != to").distinct(), round_)
    roots = pairs.select(F.col("to").alias("node"), "to").distinct()
    looped = links.where(F.col(a) == F.col(b)).select(F.col(a).alias("node"), F.col(a).alias("to")).distinct()
    alone = looped.join(pairs.select("node").union(roots.select("node")), "node", "left_anti")
    return pairs.unionByName(roots).unionByName(alone).withColumnRenamed("to", "component")
