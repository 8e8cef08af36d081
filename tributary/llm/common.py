"""Helpers that the corpus operators share: reading tables, running Python over texts, writing intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from tributary.session import run_dir

#: Bytes of text that a Python worker holds in derived form at once; a longer text is taken alone.
SLICE_BYTES = 1_000_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder: computed once, and safe from lost executors."""
    path = f"{run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts together stay near ``size`` bytes, one row at least."""
    import numpy as np

    if not batch.num_rows:
        return
    texts = batch.column(column)
    lengths = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield batch.slice(a, b - a)


def map_texts(
    docs: DataFrame,
    text: str | Column,
    carry: Sequence[str] | None,
    fields: Sequence[StructField],
    start: Callable[[], Callable[..., dict[str, list]]],
    beside: Sequence[str] = (),
) -> DataFrame:
    """Run a Python function over whole texts, a bounded slice of rows at a time.

    Returns a column ``row``, a struct of the input columns named in ``carry`` (all if None, no ``row`` if
    empty), and the ``fields`` beside it, so no input column can clash with a result. ``start`` is called
    once for each task and returns the function, which gets a list of texts (null as empty) and a list for each
    column in ``beside``.
    """
    kept = list(docs.columns if carry is None else carry)
    value = docs[text] if isinstance(text, str) else text
    row = [F.struct(*(docs[c] for c in kept)).alias("row")] if kept else []
    others = [docs[c].alias(f"beside{i}") for i, c in enumerate(beside)]
    rows = docs.select(F.coalesce(value, F.lit("")).alias("text"), *others, *row)
    first = 1 + len(others)
    schema = StructType([*rows.schema[first:], *fields])
    types = {f.name: to_arrow_type(f.dataType) for f in fields}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = None
        for batch in batches:
            function = function or start()
            for part in slices(batch):
                out = function(*(c.to_pylist() for c in part.columns[:first]))
                columns = [pa.array(out[name], kind) for name, kind in types.items()]
                yield pa.RecordBatch.from_arrays([*part.columns[first:], *columns], schema.names)

    return rows.mapInArrow(run, schema)
