"""Remove every byte that a long string covers which also starts somewhere else in the corpus.

A sparse suffix array finds them. Each window of ``length`` bytes is filed under its anchor, the place inside
it whose next ``LEAD`` bytes have the smallest hash, so equal windows have equal anchors. Then:

1. Anchors are compared by hash. One that is unique cannot hold a repeated window; windows around anchors whose
   whole surroundings recur are repeated; what is left differs only in part.
2. Those suffixes are range-partitioned by their leading bytes, with splitters that Spark samples. Equal leading
   bytes never lie on both sides of a splitter, so no match crosses a boundary.
3. Each partition sorts its windows by multikey quicksort, eight bytes at a time, and drops what is alone.

Strings are judged on the input, not on what is left, and never cross texts; overlaps count. Equal texts repeat
each other. Null texts are empty, and texts shorter than ``length`` stay whole. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tributary.llm.common import SLICE_BYTES, map_texts, slices, table, written
from tributary.llm.shingles import mix, text_bytes

LENGTH = 200
LEAD = 32
#: Texts whose anchors are compared in one task, about.
BUCKET_TEXTS = 4000
#: Bytes of surroundings that are sorted at once; only a larger group of equal leading bytes exceeds it.
SORTED_BYTES = 4_000_000

_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of window starts with one anchor: first start, last start, anchor, and a hash of the bytes there."""
    h = _BYTES[data]
    size = 1
    while size < LEAD:
        h = h[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + h[size:]
        size *= 2
    h = mix(h)
    # The place breaks ties and comes back out of the minimum.
    bits = np.uint64(int(len(h)).bit_length())
    least = (h >> bits << bits) | np.arange(len(h), dtype=np.uint64)
    window, size = length - LEAD + 1, 1
    while 2 * size <= window:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if window > size:
        least = np.minimum(least[: len(least) - (window - size)], least[window - size :])
    at = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.append(first[1:], len(at)) - 1
    return first, last, at[first], h[at[first]]


def repeated_windows(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the windows occur more than once: a multikey quicksort over words of eight bytes."""
    words = np.ndarray(len(data) - 7, ">u8", data, 0, (1,))
    left, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]:
        word = words[starts[left] + depth]
        order = np.lexsort((word, group))
        left, group, word = left[order], group[order], word[order]
        new = np.ones(len(left) + 1, bool)
        new[1:-1] = (group[1:] != group[:-1]) | (word[1:] != word[:-1])
        group = np.cumsum(new[:-1])
        again = ~(new[:-1] & new[1:])
        left, group = left[again], group[again]
    found = np.zeros(len(starts), bool)
    found[left] = True
    return found


def _packed(first, last, anchor):
    return (first << 16) | ((last - first) << 8) | (anchor - first)


def _read_anchors(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    from xxhash import xxh3_64_intdigest

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in slices(batch):
                data, offsets = text_bytes(part.column("text"))
                out = []
                for key, a, b in zip(part.column("key").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                    if b - a < length or key in seen:
                        continue
                    seen.add(key)
                    # Blocks of a long text overlap so that each window lies in one.
                    for c in range(a, b - length + 1, SLICE_BYTES):
                        own = data[c : min(b, c + SLICE_BYTES + length - 1)]
                        first, last, anchor, lead = anchors(own, length)
                        view = own.tobytes()
                        around = [xxh3_64_intdigest(view[x : y + length]) for x, y in zip(first.tolist(), last.tolist(), strict=True)]
                        place = _packed(first + (c - a), last + (c - a), anchor + (c - a))
                        around = np.array(around, np.uint64) + (anchor - first).astype(np.uint64)
                        out.append((lead, around, np.full(len(lead), key, np.int64), place))
                if out:
                    lead, *rest = (np.concatenate(x) for x in zip(*out, strict=True))
                    bucket = (lead % np.uint64(buckets)).astype(np.int64)
                    order = np.argsort(bucket, kind="stable")
                    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1)).tolist()
                    rows = np.stack([lead.astype(np.int64), rest[0].astype(np.int64), *rest[1:]], axis=1)[order]
                    packed = [rows[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(order)], strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(bucket[order][cuts]), pa.array(packed, pa.binary())], ["bucket", "anchors"])

    return docs.select("text", "key").mapInArrow(read, "bucket long, anchors binary")


def _compare_anchors(read: DataFrame) -> DataFrame:
    """(key, place, whole): surroundings that recur as a whole, and one of each kind that may recur in part."""

    def compare(table_: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(table_.column("anchors").to_pylist()), np.int64).reshape(-1, 4)
        rows = rows[np.lexsort(rows.T[::-1])]
        differ = lambda n: np.concatenate([[True], (rows[1:, :n] != rows[:-1, :n]).any(axis=1), [True]])
        rows = rows[differ(4)[:-1]]  # equal texts read by different tasks
        lead, around = differ(1), differ(2)
        whole = ~(around[:-1] & around[1:])
        group = np.cumsum(lead[:-1]) - 1
        kinds = np.bincount(group, around[:-1])
        partly = around[:-1] & (kinds[group] > 1)
        place = np.concatenate([rows[whole, 2:], rows[partly, 2:]])
        return pa.table({"key": place[:, 0], "place": place[:, 1], "whole": np.repeat([True, False], [whole.sum(), partly.sum()])})

    return read.groupBy("bucket").applyInArrow(compare, "key long, place long, whole boolean")


def _suffixes(docs: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The surroundings that may recur in part, with their leading bytes from the anchor on."""
    wanted = places.where("not whole").groupBy("key").agg(F.collect_list("place").alias("places"))
    texts = docs.select("key", "text").join(wanted, "key")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in slices(batch, size=SLICE_BYTES // 4):
                out = []
                for key, text, own in zip(*(part.column(c).to_pylist() for c in ("key", "text", "places")), strict=True):
                    if key in seen:
                        continue
                    seen.add(key)
                    data = text.encode()
                    for place in own:
                        first, more, anchor = place >> 16, place >> 8 & 255, place & 255
                        at = first + anchor
                        out.append((data[at : at + LEAD], key, first, data[first : first + more + length]))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], ["lead", "key", "first", "around"])

    return texts.mapInArrow(cut, "lead binary, key long, first long, around binary")


def _sorted_repeats(suffixes: DataFrame, length: int) -> DataFrame:
    """(key, first, last): runs of window starts that recur, from the sorted suffixes of each partition."""

    def compare(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        around = [x for r in rows for x in r.column("around").to_pylist()]
        key = np.concatenate([r.column("key").to_numpy() for r in rows])
        first = np.concatenate([r.column("first").to_numpy() for r in rows])
        sizes = np.array([len(x) for x in around])
        windows = sizes - length + 1
        owner = np.repeat(np.arange(len(key)), windows)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        data = np.frombuffer(b"".join(around), np.uint8)
        found = repeated_windows(data, (np.cumsum(sizes) - sizes)[owner] + inside, length)
        edge = found.copy()
        edge[1:] &= ~found[:-1] | (owner[1:] != owner[:-1])
        stop = found.copy()
        stop[:-1] &= ~found[1:] | (owner[1:] != owner[:-1])
        a, b = np.flatnonzero(edge), np.flatnonzero(stop)
        start = first[owner[a]] + inside[a]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (key[owner[a]], start, start + (b - a))], ["key", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            for part in slices(batch, "around", SORTED_BYTES // 4):
                lead = part.column("lead")
                if size > SORTED_BYTES:
                    # Sort what is held up to where the leading bytes change.
                    leads = lead.to_pylist()
                    cut = next((i for i, x in enumerate(leads) if x != last), None)
                    if cut is not None:
                        yield compare([*held, part.slice(0, cut)])
                        held, size, part = [], 0, part.slice(cut)
                held.append(part)
                size += pc.sum(pc.binary_length(part.column("around"))).as_py() or 0
                last = lead[-1].as_py()
        if held:
            yield compare(held)

    parts = suffixes.repartitionByRange("lead").sortWithinPartitions("lead")
    return parts.mapInArrow(run, "key long, first long, last long")


_SPAN = StructType([StructField("start", LongType()), StructField("end", LongType())])


def remove_repeats(
    docs: DataFrame, *, text: str = "text", carry: Sequence[str] | None = None, length: int = LENGTH
) -> DataFrame:
    """Each document's input columns as ``row``, the ``kept`` bytes, and the removed ``spans`` of its UTF-8 text."""
    value = F.coalesce(docs[text], F.lit(""))
    keyed = docs.select(value.alias("text"), F.xxhash64(value).alias("key"))
    buckets = max(16, docs.count() // BUCKET_TEXTS)
    places = written(_compare_anchors(_read_anchors(keyed, length, buckets)), "anchors")
    parts = _sorted_repeats(written(_suffixes(keyed, places, length), "suffixes"), length)
    first = F.shiftright("place", 16)
    whole = places.where("whole").select("key", first.alias("first"), (first + F.shiftright("place", 8).bitwiseAND(F.lit(255))).alias("last"))
    copies = keyed.groupBy("key").agg(F.count("*").alias("n"), F.max(F.octet_length("text")).alias("size")).where(F.col("n") > 1)
    copies = copies.where(F.col("size") >= length).select("key", F.lit(0).cast("long").alias("first"), (F.col("size") - length).cast("long").alias("last"))
    runs = whole.union(parts).union(copies).groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("runs"))

    kept = list(docs.columns if carry is None else carry)
    rows = docs.select(F.struct(*(docs[c] for c in kept)).alias("source"), value.alias("text"), F.xxhash64(value).alias("key"))
    fields = [StructField("kept", BinaryType()), StructField("spans", ArrayType(_SPAN))]

    def start():
        def cut(text: str, runs: list | None) -> tuple[bytes, list]:
            data, spans = text.encode(), []
            for r in sorted(runs or [], key=lambda r: r["first"]):
                if spans and r["first"] <= spans[-1]["end"]:
                    spans[-1]["end"] = max(spans[-1]["end"], r["last"] + length)
                else:
                    spans.append({"start": r["first"], "end": r["last"] + length})
            edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(data)]
            return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)), spans

        def run(texts: list[str], runs: list) -> dict[str, list]:
            done = [cut(t, r) for t, r in zip(texts, runs, strict=True)]
            return {"kept": [k for k, _ in done], "spans": [s for _, s in done]}

        return run

    found = map_texts(rows.join(runs, "key", "left"), "text", ["source"], fields, start, beside=["runs"])
    return found.select(F.col("row.source").alias("row"), "kept", "spans")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many bytes repeated strings cover, in how many runs, and a digest of the rest."""
    found = remove_repeats(table(spark, folder, "documents"), carry=["doc_id"])
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "row.doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
