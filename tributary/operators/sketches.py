"""Count-min sketch: item frequencies with a bounded overcount in fixed memory.

The sketch is a ``depth x width`` table of counters; an item adds its weight
to one counter per row, chosen by a seeded hash. Its estimate is the smallest
of its counters, never below the true count and above it by at most
``e / width * N`` with probability ``1 - exp(-depth)`` per item (N = total
weight). Building the sketch is a grouped sum over (row, column) cells with
partial aggregation, so its size is ``depth * width`` rows whatever the data
size, small enough to broadcast by construction.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sketch_shape(eps: float, delta: float) -> tuple[int, int]:
    """(depth, width) for overcount at most ``eps * N`` with probability ``1 - delta`` per item."""
    return max(1, math.ceil(math.log(1 / delta))), max(1, math.ceil(math.e / eps))


def _cells(item: str, depth: int, width: int):
    return F.explode(
        F.array(
            *[
                F.struct(F.lit(r).alias("row"), F.pmod(F.xxhash64(F.col(item), F.lit(r)), F.lit(width)).alias("cell"))
                for r in range(depth)
            ]
        )
    )


def count_min_sketch(df: DataFrame, item: str, depth: int, width: int) -> DataFrame:
    """The sketch as (row, cell, n) counters over non-null ``item`` values."""
    x = df.filter(F.col(item).isNotNull()).select(_cells(item, depth, width).alias("c"))
    return x.groupBy(F.col("c.row").alias("row"), F.col("c.cell").alias("cell")).agg(F.count(F.lit(1)).alias("n"))


def estimate_counts(items: DataFrame, sketch: DataFrame, item: str, depth: int, width: int, out: str = "estimate") -> DataFrame:
    """Estimate for each row of ``items``: the smallest of its counters in ``sketch``."""
    probes = items.select(item, _cells(item, depth, width).alias("c")).select(
        item, F.col("c.row").alias("row"), F.col("c.cell").alias("cell")
    )
    return (
        probes.join(F.broadcast(sketch), ["row", "cell"], "left")
        .groupBy(item)
        .agg(F.min(F.coalesce(F.col("n"), F.lit(0))).cast("double").alias(out))
    )


def approx_item_counts(df: DataFrame, item: str, eps: float = 0.0005, delta: float = 0.001, out: str = "estimate") -> DataFrame:
    """Every distinct non-null ``item`` with its count-min estimate."""
    depth, width = sketch_shape(eps, delta)
    sketch = count_min_sketch(df, item, depth, width)
    items = df.filter(F.col(item).isNotNull()).select(item).distinct()
    return estimate_counts(items, sketch, item, depth, width, out)
