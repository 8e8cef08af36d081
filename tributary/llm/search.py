"""Ranked word search over whole documents with bit-sliced Bloom signatures.

Every document sets a few bits for each of its terms, and a few more where a term occurs twice, three times and so
on. Documents of about equal size share a block, stored by bit: one bitmap over the documents for each bit position.
The bitmaps of a query term joined by AND overestimate which documents hold it, and how often; their weighted sums
give each document an upper bound of its score. The documents with the highest bounds are scored exactly first,
which settles the score that a result must reach. All documents whose bound reaches it are then scored from their
text, so the result is exact.

A term is a run of ASCII letters, digits and other characters outside ASCII, with only A-Z lower-cased. Rare terms
weigh more, repeated ones less and less, and long documents less than short ones; see :class:`Statistics`. Null and
empty documents are never found; queries without terms find nothing. Rows of one item id are one query. Repeated rows
are documents of their own, ranked next to each other. The queries are taken in parts of ``PART_BYTES`` of text,
and the documents are indexed for each part.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from tributary.llm.common import map_texts, slices, table, written
from tributary.llm.decontamination import normal_words
from tributary.llm.shingles import mix, text_bytes, word_hashes

RESULTS = 10
#: Bytes of query text for which the documents are indexed and searched at once.
PART_BYTES = 200_000
#: A term sets bits of its own at each of these numbers of occurrences.
LEVELS = (1, 2, 3, 5, 9)
#: Bits for each term and level, and how many of them it sets.
BITS_EACH, HASHES = 8, 3
#: Candidates that are sent to every executor; more are joined by a shuffle.
SENT_CANDIDATES = 500_000
#: Numbers held at once while bounds are summed.
SUMMED = 4_000_000

_NORMAL = np.full(256, 0x20, np.uint8)
for _a, _b in ((0x30, 0x3A), (0x61, 0x7B), (0x80, 0x100)):
    _NORMAL[_a:_b] = np.arange(_a, _b)
_NORMAL[0x41:0x5B] = np.arange(0x61, 0x7B)

_INDEX = "width int, marks array<long>, lengths array<long>, bits binary, terms array<int>, documents array<long>"
_SCORES = [StructField("found", ArrayType(StructType([StructField("item", IntegerType()), StructField("score", LongType())])))]


def term_hashes(terms: Sequence[bytes]) -> np.ndarray:
    data = np.frombuffer(b" ".join(terms), np.uint8)
    return word_hashes(data, np.array([0, len(data)]))[0]


def bit_places(hashes: np.ndarray, level: int, width: int) -> list[np.ndarray]:
    """The bits of each term at one level, in signatures of ``width`` bits (a power of two)."""
    return [(mix(hashes + np.uint64(HASHES * level + k + 1)) & np.uint64(width - 1)).astype(np.int64) for k in range(HASHES)]


def _occurrences(hashes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's distinct terms: (document, hash, occurrences)."""
    document = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    order = np.lexsort((hashes, document))
    hashes, document = hashes[order], document[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (document[1:] != document[:-1])
    first = np.flatnonzero(new)
    return document[first], hashes[first], np.diff(np.append(first, len(hashes)))


def signature_blocks(docs: DataFrame, text: str, vocabulary) -> DataFrame:
    """Blocks of signatures, with the number of documents that hold each term of the broadcast ``vocabulary``.

    ``vocabulary`` is a sorted array of term hashes; ``mark`` is the hash of a text by which it is found again.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            for part in slices(batch):
                data, offsets = text_bytes(part.column("text"))
                hashes, ends = word_hashes(_NORMAL[data], offsets)
                lengths = np.diff(ends)
                document, term, n = _occurrences(hashes, ends)
                if not len(term):
                    continue
                place = np.minimum(np.searchsorted(known, term), max(len(known) - 1, 0))
                found = np.bincount(place[known[place] == term], minlength=1) if len(known) else np.zeros(1, np.int64)
                terms = np.flatnonzero(found)
                entries = np.bincount(document, np.searchsorted(LEVELS, n, "right"), len(lengths))
                widths = BITS_EACH << np.ceil(np.log2(np.maximum(entries, 1))).astype(np.int64)
                marks = part.column("mark").to_numpy()
                for width in np.unique(widths[lengths > 0]).tolist():
                    members = np.flatnonzero((widths == width) & (lengths > 0))
                    column = np.full(len(lengths), -1)
                    column[members] = np.arange(len(members))
                    held = column[document] >= 0
                    bits = np.zeros((width, len(members)), bool)
                    for level, least in enumerate(LEVELS):
                        those = held & (n >= least)
                        for places in bit_places(term[those], level, width):
                            bits[places, column[document[those]]] = True
                    packed = np.packbits(bits, axis=1).tobytes()
                    row = [[width], [marks[members]], [lengths[members]], [packed], [terms.astype(np.int32)], [found[terms].astype(np.int64)]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(v, t) for v, t in zip(row, _ARROW, strict=True)], ["width", "marks", "lengths", "bits", "terms", "documents"]
                    )
                    terms = terms[:0]

    rows = docs.where(docs[text].isNotNull()).select(docs[text].alias("text"), F.xxhash64(docs[text]).alias("mark"))
    return rows.mapInArrow(run, _INDEX)


_ARROW = [pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64())]


@dataclass(frozen=True)
class Statistics:
    """Numbers of documents and of all their terms, from which scores are computed in whole numbers."""

    documents: int
    terms: int

    def weight(self, holding: int) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holding + 1)))

    def damping(self, length):
        """Grows with the length of a document, from 10 for the shortest; 100 at the average."""
        return 10 + 90 * length * self.documents // self.terms


def term_score(n, damping):
    return 1_000_000_000 * n // (1000 * n + 8 * damping)


@dataclass(frozen=True)
class Queries:
    """The terms of all queries one after the other, as places in the sorted ``vocabulary``."""

    vocabulary: np.ndarray
    names: dict[bytes, int]
    places: np.ndarray
    #: Where each query starts in ``places``; none is empty.
    starts: np.ndarray
    statistics: Statistics
    weights: np.ndarray

    def sums(self, values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The sum of each query's terms over ``values`` (terms by documents), for a few queries at a time."""
        ends = np.append(self.starts[1:], len(self.places))
        a = 0
        while a < len(self.starts):
            b = max(a + 1, int(np.searchsorted(ends, self.starts[a] + SUMMED // max(1, values.shape[1]), "right")))
            rows = values[self.places[self.starts[a] : ends[b - 1]]]
            yield a, np.add.reduceat(rows, self.starts[a:b] - self.starts[a], axis=0)
            a = b


def score_bounds(queries: Queries, width: int, lengths: np.ndarray, bits: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Upper bounds of the scores of a block's documents, for a few queries at a time."""
    rows = np.frombuffer(bits, np.uint8).reshape(width, -1)
    damping = queries.statistics.damping(lengths)
    values = np.zeros((len(queries.vocabulary), len(lengths)), np.int64)
    held, before = None, 0
    for level in range(len(LEVELS)):
        for places in bit_places(queries.vocabulary, level, width):
            held = rows[places] if held is None else held & rows[places]
        most = term_score(LEVELS[level + 1] - 1, damping) if level + 1 < len(LEVELS) else 1_000_000
        values += np.unpackbits(held, axis=1, count=len(lengths)) * (most - before)
        before = most
    yield from queries.sums(values * queries.weights[:, None])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, int, np.ndarray, bytes]]:
    for batch in batches:
        for i in range(batch.num_rows):
            marks, width, lengths, bits = (batch.column(c)[i] for c in ("marks", "width", "lengths", "bits"))
            yield marks.values.to_numpy(), width.as_py(), lengths.values.to_numpy(), bits.as_buffer()


def highest_bounds(index: DataFrame, queries, results: int) -> DataFrame:
    """The texts with the highest bounds for each query, as many as ``results`` from each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = queries.value
        best = np.zeros((len(q.starts), results), np.int64)
        marks = np.zeros((len(q.starts), results), np.int64)
        for own, *block in _blocks(batches):
            for a, bounds in score_bounds(q, *block):
                b = a + len(bounds)
                both = np.concatenate([best[a:b], bounds], axis=1)
                names = np.concatenate([marks[a:b], np.broadcast_to(own, bounds.shape)], axis=1)
                top = np.argpartition(-both, results - 1, axis=1)[:, :results]
                best[a:b], marks[a:b] = np.take_along_axis(both, top, 1), np.take_along_axis(names, top, 1)
        item, k = np.nonzero(best)
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(best[item, k]), pa.array(marks[item, k])], ["item", "bound", "mark"])

    found = index.select("marks", "width", "lengths", "bits").mapInArrow(run, "item int, bound long, mark long")
    order = Window.partitionBy("item").orderBy(F.desc("bound"), "mark")
    return found.withColumn("k", F.row_number().over(order)).where(F.col("k") <= results).select("mark").distinct()


def reaching(index: DataFrame, queries, least) -> DataFrame:
    """The texts whose bound reaches the ``least`` score of some query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q, floor = queries.value, least.value
        for own, *block in _blocks(batches):
            kept = np.zeros(len(own), bool)
            for a, bounds in score_bounds(q, *block):
                kept |= (bounds >= floor[a : a + len(bounds), None]).any(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(own[kept])], ["mark"])

    return index.select("marks", "width", "lengths", "bits").mapInArrow(run, "mark long").distinct()


def exact_scores(docs: DataFrame, text: str, carry, marks: DataFrame, queries, least) -> DataFrame:
    """Score the documents with the given texts: (``row`` if it has columns, item, score), where the score reaches the ``least`` one."""
    marks = written(marks, "candidates")
    if marks.count() <= SENT_CANDIDATES:
        marks = F.broadcast(marks)
    own = docs.withColumn("mark of text", F.xxhash64(docs[text]))
    own = own.join(marks.withColumnRenamed("mark", "mark of text"), "mark of text", "left_semi")

    def start():
        q, floor = queries.value, least.value

        def run(texts: list[str]) -> dict[str, list]:
            out = []
            for t in texts:
                counts = Counter(normal_words(t))
                damping = q.statistics.damping(counts.total())
                values = np.zeros((len(q.vocabulary), 1), np.int64)
                for term in counts.keys() & q.names.keys():
                    place = q.names[term]
                    values[place] = q.weights[place] * term_score(counts[term], damping)
                scores = np.concatenate([s[:, 0] for _, s in q.sums(values)])
                out.append([{"item": i, "score": int(scores[i])} for i in np.flatnonzero(scores >= floor).tolist()])
            return {"found": out}

        return run

    scored = map_texts(own, text, carry, _SCORES, start)
    kept = [c for c in scored.columns if c != "found"]
    return scored.select(*kept, F.explode("found").alias("hit")).select(*kept, "hit.*")


def search(
    docs: DataFrame,
    items: DataFrame,
    *,
    text: str = "text",
    order: str = "doc_id",
    carry: Sequence[str] | None = None,
    item_id: str = "item_id",
    item_text: str = "text",
    results: int = RESULTS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """The ``results`` best documents for each item: (item id, ``rank`` from 1, ``score``, ``row``).

    ``row`` has the columns in ``carry``, all if None; ``order``, one of them, ranks equal scores. Scores are above 0.
    """
    pairs = items.select(items[item_id].alias("id"), F.coalesce(items[item_text], F.lit("")).alias("text"))
    size = pairs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // part_bytes))
    found = [
        _search_part(docs, pairs.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == k), text, order, carry, results) for k in range(parts)
    ]
    return reduce(DataFrame.unionAll, found).withColumnRenamed("id", item_id)


def _search_part(docs: DataFrame, pairs: DataFrame, text: str, order: str, carry, results: int) -> DataFrame:
    context = docs.sparkSession.sparkContext
    terms: dict = {}
    for row in pairs.toLocalIterator():
        terms.setdefault(row["id"], set()).update(normal_words(row["text"]))
    ids = [i for i, own in terms.items() if own]
    names = sorted(set().union(*terms.values()))
    hashes = term_hashes(names)
    by_hash = np.argsort(hashes)
    place = {names[k]: i for i, k in enumerate(by_hash.tolist())}
    vocabulary = hashes[by_hash]

    index = written(signature_blocks(docs, text, context.broadcast(vocabulary)), "signatures")
    of_all = index.select(F.sum(F.size("lengths")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    statistics = Statistics(of_all[0] or 0, of_all[1] or 0)
    holding = np.zeros(len(names), np.int64)
    for row in index.select(F.explode(F.arrays_zip("terms", "documents")).alias("t")).groupBy("t.terms").agg(F.sum("t.documents").alias("n")).collect():
        holding[row["terms"]] = row["n"]
    own = [sorted(place[t] for t in terms[i]) for i in ids]
    queries = context.broadcast(
        Queries(
            vocabulary,
            place,
            np.array([p for o in own for p in o], np.int64),
            np.cumsum([0, *map(len, own[:-1])]) if own else np.zeros(0, np.int64),
            statistics,
            np.array([statistics.weight(n) for n in holding.tolist()], np.int64),
        )
    )
    least = np.ones(len(ids), np.int64)
    ranking = lambda *by: F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), *by))
    if ids and statistics.documents:
        first = exact_scores(docs, text, [], highest_bounds(index, queries, results), queries, context.broadcast(least))
        for row in first.withColumn("k", ranking()).where(F.col("k") == results).collect():
            least[row["item"]] = row["score"]
        marks = reaching(index, queries, context.broadcast(least))
    else:
        marks = docs.sparkSession.createDataFrame([], "mark long")
    scored = exact_scores(docs, text, carry, marks, queries, context.broadcast(least))
    best = scored.withColumn("rank", ranking(F.col(f"row.{order}"))).where(F.col("rank") <= results)
    numbered = docs.sparkSession.createDataFrame(list(enumerate(ids)), StructType([StructField("item", IntegerType()), StructField("id", pairs.schema["id"].dataType)]))
    return best.join(F.broadcast(numbered), "item").select("id", "rank", "score", "row")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    found = search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), carry=["doc_id"])
    return found.select("item_id", "rank", "row.doc_id", "score")
