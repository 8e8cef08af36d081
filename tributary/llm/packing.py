"""Pack encoded documents into training sequences with bounded memory.

Each partition keeps at most ``open_windows`` sequences open. A document first fills whole sequences of its
own; what is left goes to the open sequence with the least room that still holds it. When none does and no
more may be opened, the fullest is topped up with the head of the document and emitted. Sequences still open
at the end of the partitions are few; they are merged with each other, best fit again.

A document's tokens are its ids and one end id, so null and empty texts have one token. Repeated documents
are packed as often as they occur. An empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tributary.llm.common import slices, table, written
from tributary.llm.tokens import byte_bpe, encode

SEQUENCE_TOKENS = 2048
OPEN_WINDOWS = 64
END_ID = 1
#: Partitions whose open sequences are merged together: at most this times OPEN_WINDOWS rows in one group.
MERGED_PARTITIONS = 64


class OpenWindows:
    """The open sequences of one partition: how full each is, and where the next piece goes."""

    def __init__(self, size: int, most: int, first_id: int):
        self.size, self.most, self.next_id = size, most, first_id
        self.filled: dict[int, int] = {}

    def _open(self) -> int:
        self.next_id += 1
        self.filled[self.next_id] = 0
        return self.next_id

    def _add(self, window: int, n: int) -> tuple[int, int, int]:
        offset = self.filled[window]
        self.filled[window] += n
        if self.filled[window] == self.size:
            del self.filled[window]
        return window, offset, n

    def place(self, n: int) -> Iterator[tuple[int, int, int]]:
        """Cut ``n`` tokens into pieces: (sequence, offset in it, length), in order."""
        while n >= self.size:
            yield self._add(self._open(), self.size)
            n -= self.size
        if not n:
            return
        fits = [(used, -w) for w, used in self.filled.items() if used + n <= self.size]
        if fits:
            yield self._add(-max(fits)[1], n)
            return
        if len(self.filled) >= self.most:
            fullest = max(self.filled, key=self.filled.get)
            room = self.size - self.filled[fullest]
            yield self._add(fullest, room)
            n -= room
        yield self._add(self._open(), n)


def pack(
    docs: DataFrame,
    *,
    text: str = "text",
    carry: Sequence[str] | None = None,
    size: int = SEQUENCE_TOKENS,
    open_windows: int = OPEN_WINDOWS,
    with_ids: bool = True,
    tokenizers: str | None = None,
) -> DataFrame:
    """One row per piece of a document.

    Columns: ``row`` (the input columns in ``carry``, all if None), ``start`` and ``length`` (the piece
    within its document), ``doc_tokens``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    numbers), ``ids`` (those bytes, if ``with_ids``), ``sequence_id`` and ``offset``. The pieces are written
    once to the shared folder, since the merge reads them twice.
    """
    kept = list(docs.columns if carry is None else carry)
    rows = docs.select(F.struct(*(docs[c] for c in kept)).alias("row"), F.coalesce(docs[text], F.lit("")).alias("text"))
    longs = ["start", "length", "doc_tokens", "ids_crc32", "sequence_id", "offset"]
    schema = StructType(
        [
            rows.schema["row"],
            *(StructField(name, LongType()) for name in longs),
            *([StructField("ids", BinaryType())] if with_ids else []),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        encoding = byte_bpe(tokenizers)
        windows = OpenWindows(size, open_windows, TaskContext.get().partitionId() << 36)
        end = np.array([END_ID], "<u4")
        for batch in batches:
            for part in slices(batch):
                source, pieces, ids = [], [], []
                for i, value in enumerate(part.column("text").to_pylist()):
                    tokens = np.concatenate([encode(encoding, value).astype("<u4", copy=False), end])
                    start = 0
                    for sequence, offset, n in windows.place(len(tokens)):
                        data = tokens[start : start + n].tobytes()
                        source.append(i)
                        pieces.append((start, n, len(tokens), crc32(data), sequence, offset))
                        if with_ids:
                            ids.append(data)
                        start += n
                columns = [pa.array(c, pa.int64()) for c in zip(*pieces, strict=True)]
                more = [pa.array(ids, pa.binary())] if with_ids else []
                yield pa.RecordBatch.from_arrays(
                    [part.column("row").take(pa.array(source, pa.int64())), *columns, *more], schema.names
                )

    return merge_open(written(rows.mapInArrow(run, schema), "packing"), size)


def merge_open(pieces: DataFrame, size: int) -> DataFrame:
    """Put sequences that are not full together, whole, where they fit; each group of partitions for itself."""
    fills = pieces.groupBy("sequence_id").agg(F.sum("length").alias("used")).where(F.col("used") < size)
    fills = fills.withColumn("part", F.shiftright("sequence_id", 36).cast("long"))
    group = F.floor(F.col("part") / MERGED_PARTITIONS)

    def best_fit(frame):
        import pandas as pd

        order = frame.sort_values(["used", "sequence_id"], ascending=[False, True])
        targets: dict[int, int] = {}
        moved = []
        for sequence, used in zip(order["sequence_id"], order["used"], strict=True):
            fits = [(full, -t) for t, full in targets.items() if full + used <= size]
            target = -max(fits)[1] if fits else sequence
            base = targets.get(target, 0)
            moved.append((sequence, target, base))
            targets[target] = base + used
            if targets[target] == size:
                del targets[target]
        return pd.DataFrame(moved, columns=["sequence_id", "target", "base"])

    moves = fills.groupBy(group.alias("part_group")).applyInPandas(best_fit, "sequence_id long, target long, base long")
    joined = pieces.join(moves, "sequence_id", "left")
    sequence = F.coalesce("target", "sequence_id").alias("sequence_id")
    offset = (F.col("offset") + F.coalesce("base", F.lit(0))).alias("offset")
    return joined.select(*({"sequence_id": sequence, "offset": offset}.get(c, F.col(c)) for c in pieces.columns))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document: where it starts, how long it is, and where it lies in which sequence."""
    pieces = pack(table(spark, folder, "documents"), carry=["doc_id"], with_ids=False)
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return pieces.select(F.col("row.doc_id").alias("doc_id"), *names)
