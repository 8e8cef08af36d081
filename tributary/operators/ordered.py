"""Ordered scans per key that stay parallel when one key holds many rows.

Running totals, previous/next events and running maxima are window functions
ordered within a key. A plain ``Window.partitionBy(key)`` sends every row of a
key to one task, so a key holding a third of the rows would be sorted by one
task. :func:`keyed_scan` instead cuts such a key's rows, in their order, into
ranges ("buckets") of about ``rows_per_bucket`` rows and runs the window per
(key, bucket). A small summary per (key, bucket) -- the bucket's totals, its
first and its last few events -- is scanned per key in bucket order and joined
back, which carries totals and neighbours across bucket borders. A hot key is
then spread over as many tasks as it has buckets, however its rows crowd or
stray along the order columns.

With no key, the same scan gives a global running aggregate in arrival order
(for example the largest event time seen so far) without a single-partition
window over the raw rows.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows per range of the order column, and the most rows a key may have before
# it is split: each (key, range) pair is sorted by one task. Read at call time.
DEFAULT_ROWS_PER_BUCKET = 2_000_000

_KEY = "_scan_key"
_BUCKET = "_scan_bucket"
_RN = "_scan_rn"
_CNT = "_scan_cnt"
_HOT = "_scan_hot"

# Range borders that are compared one by one in generated code.
PLAIN_BORDERS = 128

# Rows looked at per range when a hot key's borders are chosen.
SAMPLES_PER_BUCKET = 64


@dataclass(frozen=True)
class Running:
    """A running aggregate: ``how`` is ``sum`` or ``max``; ``inclusive`` counts the current row."""

    expr: Column
    how: str = "sum"
    inclusive: bool = True


def _default_for(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BinaryType):
        return F.lit(bytearray()).cast("binary")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return F.lit(0).cast("long").cast(dtype) if not isinstance(dtype, T.DateType) else F.lit("1970-01-01").cast("date")
    return F.lit(0).cast(dtype)


def null_safe_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """One non-null struct column standing for ``keys``, where null is a key of its own.

    Grouping, partitioning and equi-joins on it treat two null keys as equal.
    """
    if not keys:
        return F.lit(0)
    types = {f.name: f.dataType for f in df.schema.fields}
    fields = []
    for i, k in enumerate(keys):
        fields.append(F.col(k).isNull().alias(f"n{i}"))
        fields.append(F.coalesce(F.col(k), _default_for(types[k])).alias(f"v{i}"))
    return F.struct(*fields)


@dataclass(frozen=True)
class Buckets:
    """Consecutive ranges of an order column; each of the sorted ``borders`` begins a new one."""

    borders: tuple[int, ...] = ()

    def expr(self, col: str) -> Column:
        """The range of a value: the number of borders at or below it."""
        return _borders_up_to(F.col(col), self.borders, 0).cast("long")


def _borders_up_to(value: Column, borders: Sequence[int], before: int) -> Column:
    """``before`` plus the number of sorted ``borders`` at or below ``value``, by binary search."""
    if len(borders) > PLAIN_BORDERS:
        # too many for one generated method: search an array that is folded into the plan as one literal
        found = F.from_json(F.lit(json.dumps(list(borders))), "array<bigint>")
        strides = F.array(*(F.lit(1 << i) for i in reversed(range(len(borders).bit_length()))))
        step = lambda at, stride: F.when(F.get(found, at + stride - 1) <= value, at + stride).otherwise(at)
        return F.aggregate(strides, F.lit(0), step)
    if not borders:
        return F.lit(before)
    middle = len(borders) // 2
    return F.when(value < borders[middle], _borders_up_to(value, borders[:middle], before)).otherwise(
        _borders_up_to(value, borders[middle + 1 :], before + middle + 1)
    )


def order_buckets(df: DataFrame, col: str, rows_per_bucket: int | None = None, min_buckets: int | None = None) -> Buckets:
    """Cut ``col`` into ranges of about equal numbers of rows, ``rows_per_bucket`` at most.

    At least ``min_buckets`` ranges (default: four per task slot of the cluster), so a scan with no key still spreads
    over every core. The borders are approximate quantiles, so a far-away or crowded value leaves the other ranges as
    they are; only equal values always stay together. One small aggregate job reads only ``col``, and a second one if
    the rows need more ranges than the first one drew.
    """
    rows_per_bucket = rows_per_bucket or DEFAULT_ROWS_PER_BUCKET
    if min_buckets is None:
        min_buckets = 4 * df.sparkSession.sparkContext.defaultParallelism

    def drawn(n: int):
        quantiles = F.percentile_approx(col, [i / n for i in range(1, n)], max(1000, 20 * n))
        return df.agg(F.count(col).alias("rows"), quantiles.alias("borders")).first()

    found = drawn(max(2, min_buckets))
    needed = -(-found["rows"] // rows_per_bucket)
    if needed > max(2, min_buckets):
        found = drawn(needed)
    return Buckets(tuple(sorted(set(found["borders"] or ()))))


@dataclass(frozen=True)
class Layout:
    """How a keyed scan splits its rows: where the ranges of the keys too large for one task begin.

    ``borders`` holds, sorted, one (hash of the key, values of ``columns``) per
    range border: about rows / rows_per_bucket entries of a few integers. Keys
    without a border are scanned whole, one task per key.
    """

    columns: tuple[str, ...]
    borders: tuple[tuple, ...] = ()
    max_weight: int | None = None

    def is_split(self, key: Column) -> Column:
        """Whether the rows of ``key`` are cut into ranges."""
        return F.xxhash64(key).isin(sorted({b[0] for b in self.borders}))

    def bucket(self, key: Column) -> Column:
        """The range a row of a split key lies in: the number of borders at or before it, by binary search."""
        fields = ["h", *(f"c{i}" for i in range(len(self.columns)))]
        schema = f"array<struct<{', '.join(f'{f}: bigint' for f in fields)}>>"
        # parsed once: an expression over a literal is folded before the query runs
        borders = F.from_json(F.lit(json.dumps([dict(zip(fields, b)) for b in self.borders])), schema)
        row = F.struct(*(c.alias(f) for c, f in zip(_position(key, self.columns), fields)))
        strides = F.array(*(F.lit(1 << i) for i in reversed(range(len(self.borders).bit_length()))))

        def step(at: Column, stride: Column) -> Column:
            return F.when(F.get(borders, at + stride - 1) <= row, at + stride).otherwise(at)

        return F.aggregate(strides, F.lit(0), step).cast("long")


def _position(key: Column, columns: Sequence[str]) -> list[Column]:
    return [F.xxhash64(key), *(F.col(c).cast("long") for c in columns)]


def scan_layout(
    df: DataFrame,
    keys: Sequence[str],
    columns: str | Sequence[str],
    rows_per_bucket: int | None = None,
    weight: Column | None = None,
) -> Layout:
    """Where to split the keys of ``df`` that have more than ``rows_per_bucket`` rows.

    One small aggregate job, and a second one if there is such a key. Compute
    it on the raw input and pass it to every :func:`keyed_scan` over data
    derived from that input, so the jobs do not recompute the derivation.
    ``columns`` are the integer columns the scan orders by first; only rows
    equal in all of them always stay together. ``weight`` is the number of rows
    each input row stands for (e.g. its copies); the layout records its largest
    value.
    """
    rows_per_bucket = rows_per_bucket or DEFAULT_ROWS_PER_BUCKET
    columns = (columns,) if isinstance(columns, str) else tuple(columns)
    key = null_safe_key(df, keys)
    w = F.lit(1) if weight is None else weight
    per_key = df.groupBy(key.alias(_KEY)).agg(F.count(F.lit(1)).alias("n"), F.max(w).alias("w"))
    largest = per_key.agg(F.max("n").alias("n"), F.max("w").alias("w")).first()
    if (largest["n"] or 0) <= rows_per_bucket:
        return Layout(columns, (), largest["w"])
    # every ``every``-th of the looked-at rows of a key begins a range; rows are
    # chosen by hash, so that a task that runs again chooses the same ones
    rate = max(1, rows_per_bucket // SAMPLES_PER_BUCKET)
    every = max(1, rows_per_bucket // rate)
    names = [f"c{i}" for i in range(len(columns))]
    rows = df.select(*(c.alias(n) for c, n in zip(_position(key, columns), ["h", *names])))
    looked_at = rows.filter(F.pmod(F.xxhash64("h", *names), F.lit(rate)) == 0)
    nth = F.row_number().over(Window.partitionBy("h").orderBy(*names))
    borders = looked_at.withColumn("nth", nth).filter(F.col("nth") % every == 0).drop("nth").distinct()
    # struct order, nulls first, as in the search
    ordered = borders.agg(F.sort_array(F.collect_list(F.struct("h", *names))).alias("borders")).first()["borders"]
    return Layout(columns, tuple(tuple(b) for b in ordered), largest["w"])


def keyed_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket_col: str | Sequence[str],
    *,
    running: Mapping[str, Running] | None = None,
    lead: Column | None = None,
    lag: Column | None = None,
    steps: int = 1,
    rows_per_bucket: int | None = None,
    position: str | None = None,
    buckets: Buckets | None = None,
    layout: Layout | None = None,
) -> DataFrame:
    """Window scan per key in ``order``; keys too large for one task are split into ranges of ``bucket_col``.

    ``bucket_col`` names the integer columns that ``order`` begins with (one
    column if there is no key). Ties in ``order`` are broken arbitrarily.
    ``layout`` (see :func:`scan_layout`) says which keys are split and where;
    compute it on the raw input when ``df`` is itself expensive to produce.
    With no key, the whole input is split into ranges (``buckets``, default
    :func:`order_buckets`).

    Adds, for every row:
      * one column per ``running`` entry: the running sum or maximum within the key;
      * ``lead_1`` .. ``lead_<steps>``: the value of ``lead`` on the next rows of the key;
      * ``lag_1`` .. ``lag_<steps>``: the value of ``lag`` on the previous rows of the key;
      * ``position`` (if named): the 1-based position of the row within its key.
    Columns that do not exist (past the ends of the key) are null.
    """
    rows_per_bucket = rows_per_bucket or DEFAULT_ROWS_PER_BUCKET
    running = dict(running or {})
    if position:
        running[position] = Running(F.lit(1).cast("long"), "sum", True)
    n_lead = steps if lead is not None else 0
    n_lag = steps if lag is not None else 0
    edge = max(n_lead, n_lag, 1)

    base_cols = df.columns
    d = df.withColumn(_KEY, null_safe_key(df, keys))
    if not keys:
        if buckets is None:
            buckets = order_buckets(df, bucket_col, rows_per_bucket)
        split = True
        d = d.withColumn(_HOT, F.lit(True)).withColumn(_BUCKET, buckets.expr(bucket_col))
    else:
        if layout is None:
            layout = scan_layout(df, keys, bucket_col, rows_per_bucket)
        split = bool(layout.borders)
        if split:
            d = d.withColumn(_HOT, layout.is_split(F.col(_KEY)))
            d = d.withColumn(_BUCKET, F.when(F.col(_HOT), layout.bucket(F.col(_KEY))).otherwise(F.lit(0).cast("long")))
        else:
            d = d.withColumn(_BUCKET, F.lit(0).cast("long"))
    names = list(running)
    for i, name in enumerate(names):
        d = d.withColumn(f"_scan_x{i}", running[name].expr)
    if lead is not None:
        d = d.withColumn("_scan_lead_v", lead)
    if lag is not None:
        d = d.withColumn("_scan_lag_v", lag)

    # With plain column ordering and one-step neighbours, the per-bucket
    # summary is a partial aggregate of the rows; otherwise it is taken from
    # the edge rows of the window pass.
    by_aggregate = (all(isinstance(o, str) for o in order) and edge == 1) or not split
    w = Window.partitionBy(_KEY, _BUCKET).orderBy(*order)
    whole = Window.partitionBy(_KEY, _BUCKET)
    agg = {"sum": F.sum, "max": F.max}
    cols = []
    if n_lead or n_lag or not by_aggregate:
        cols.append(F.row_number().over(w).alias(_RN))
    if n_lead or not by_aggregate:
        cols.append(F.count(F.lit(1)).over(whole).alias(_CNT))
    for i, name in enumerate(names):
        spec = running[name]
        x = F.col(f"_scan_x{i}")
        frame = w.rowsBetween(Window.unboundedPreceding, 0 if spec.inclusive else -1)
        cols.append(agg[spec.how](x).over(frame).alias(f"_scan_in{i}"))
        if not by_aggregate:
            cols.append(agg[spec.how](x).over(whole).alias(f"_scan_tot{i}"))
    for j in range(1, n_lead + 1):
        cols.append(F.lead("_scan_lead_v", j).over(w).alias(f"_scan_lead_in{j}"))
    for j in range(1, n_lag + 1):
        cols.append(F.lag("_scan_lag_v", j).over(w).alias(f"_scan_lag_in{j}"))
    d2 = d.select("*", *cols)

    out = [F.col(c) for c in base_cols]
    if not split:
        # no key is large: every key is one window partition, nothing to carry
        return _finish(d2, out, names, running, n_lead, n_lag, carried=False)
    if by_aggregate:
        summary = _summary_by_aggregate(d.filter(_HOT), names, running, order, n_lead, n_lag)
    else:
        summary = _summary_from_window(d2.filter(_HOT), names, n_lead, n_lag, edge)

    ws = Window.partitionBy(_KEY).orderBy(_BUCKET)
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    scols = [F.col(_KEY), F.col(_BUCKET)]
    for i, name in enumerate(names):
        scols.append(agg[running[name].how](F.col(f"_scan_tot{i}")).over(before).alias(f"_scan_carry{i}"))
    if n_lead:
        empty = F.array().cast(summary.schema["_scan_heads"].dataType)
        nxt = F.flatten(F.array(*[F.coalesce(F.lead("_scan_heads", j).over(ws), empty) for j in range(1, n_lead + 1)]))
        scols.append(F.slice(nxt, 1, n_lead).alias("_scan_next"))
    if n_lag:
        empty = F.array().cast(summary.schema["_scan_tails"].dataType)
        prv = F.flatten(F.array(*[F.coalesce(F.lag("_scan_tails", j).over(ws), empty) for j in range(1, n_lag + 1)]))
        scols.append(F.slice(prv, 1, n_lag).alias("_scan_prev"))
    carried = summary.select(*scols)
    if not keys:
        # one row per range: small by construction
        carried = F.broadcast(carried)

    joined = d2.join(carried, [_KEY, _BUCKET], "left")
    return _finish(joined, out, names, running, n_lead, n_lag, carried=True)


def _finish(joined: DataFrame, out: list, names, running, n_lead: int, n_lag: int, carried: bool) -> DataFrame:
    """Combine in-range values with what the earlier and later ranges carry."""
    none = F.lit(None)
    for i, name in enumerate(names):
        spec = running[name]
        inner = F.col(f"_scan_in{i}")
        carry = F.col(f"_scan_carry{i}") if carried else none
        if spec.how == "sum":
            val = F.coalesce(inner, F.lit(0)) + F.coalesce(carry, F.lit(0))
        else:
            val = F.greatest(inner, carry)
        out.append(val.alias(name))
    rn, cnt = F.col(_RN), F.col(_CNT)
    after = cnt - rn
    for j in range(1, n_lead + 1):
        out.append(
            F.when(F.lit(j) <= after, F.col(f"_scan_lead_in{j}"))
            .otherwise(F.get(F.col("_scan_next"), F.lit(j) - after - 1) if carried else none)
            .alias(f"lead_{j}")
        )
    for j in range(1, n_lag + 1):
        out.append(
            F.when(F.lit(j) < rn, F.col(f"_scan_lag_in{j}"))
            .otherwise(F.get(F.col("_scan_prev"), F.lit(j) - rn) if carried else none)
            .alias(f"lag_{j}")
        )
    return joined.select(*out)


def _summary_by_aggregate(d: DataFrame, names, running, order, n_lead: int, n_lag: int) -> DataFrame:
    """Totals, first and last value per (key, bucket) by partial aggregation: no sort of the rows."""
    agg = {"sum": F.sum, "max": F.max}
    ordering = F.struct(*[F.col(o) for o in order])
    sagg = [agg[running[name].how](F.col(f"_scan_x{i}")).alias(f"_scan_tot{i}") for i, name in enumerate(names)]
    if n_lead:
        sagg.append(F.array(F.min_by("_scan_lead_v", ordering)).alias("_scan_heads"))
    if n_lag:
        sagg.append(F.array(F.max_by("_scan_lag_v", ordering)).alias("_scan_tails"))
    if not sagg:
        sagg.append(F.count(F.lit(1)).alias("_scan_n"))
    return d.groupBy(_KEY, _BUCKET).agg(*sagg)


def _summary_from_window(d2: DataFrame, names, n_lead: int, n_lag: int, edge: int) -> DataFrame:
    """Totals and the first and last few values per (key, bucket), from the edge rows of the window pass."""
    rn, cnt = F.col(_RN), F.col(_CNT)
    edges = d2.filter((rn <= edge) | (rn > cnt - edge))
    sagg = []
    for i, _ in enumerate(names):
        sagg.append(F.max(F.when(rn == cnt, F.col(f"_scan_tot{i}"))).alias(f"_scan_tot{i}"))
    if n_lead:
        heads = F.array_sort(F.collect_list(F.when(rn <= n_lead, F.struct(rn.alias("r"), F.col("_scan_lead_v").alias("v")))))
        sagg.append(F.transform(heads, lambda s: s["v"]).alias("_scan_heads"))
    if n_lag:
        # nearest previous first
        tails = F.array_sort(
            F.collect_list(F.when(rn > cnt - n_lag, F.struct((-rn).alias("r"), F.col("_scan_lag_v").alias("v"))))
        )
        sagg.append(F.transform(tails, lambda s: s["v"]).alias("_scan_tails"))
    if not sagg:
        sagg.append(F.count(F.lit(1)).alias("_scan_n"))
    return edges.groupBy(_KEY, _BUCKET).agg(*sagg)
