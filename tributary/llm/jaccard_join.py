"""Link documents whose sets of word shingles are alike, with an R-tree over count vectors.

A document's shingles are hashed into groups; the counts per group are its point. The sum of the smaller
coordinates of two points bounds how many shingles the documents share, and the largest coordinates of a tree
node bound it for all documents below. Pairs that pass are compared exactly.

Three steps keep the work in proportion to the input. First, a link needs four fifths of a document's shingles
to occur elsewhere: a third of them, those with the smallest hashes, tell which documents can have one, and all
shingles of those which still can. Second, documents that share one of their smallest hashes form families; linked documents always do. Third,
each family is cut into leaves of bounded size, and every two leaves whose bounds allow a link meet in one task.

Words are what white space separates, with A-Z lower-cased. Equal texts are one document in all three steps.
Null texts and texts without words have no shingles and no links. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import SLICE_BYTES, slices, table, written
from tributary.llm.graph import components
from tributary.llm.shingles import SHINGLE_WORDS, shingle_sets

PERCENT = 80
#: Groups that shingles are hashed into: the dimensions of a point.
GROUPS = 64
#: Documents in a leaf that travels between tasks, and in a node of the tree within it.
LEAF_DOCUMENTS = 2000
NODE_DOCUMENTS = 16
#: Documents whose hashes are compared in one task, about.
BUCKET_DOCUMENTS = 4000
#: Keys of documents that may have links are broadcast up to this many (16 MB), and joined beyond.
BROADCAST_KEYS = 1_000_000


def text_key(text: Column) -> Column:
    """A 64-bit hash that stands for a text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _sizes(n: int, percent: int) -> tuple[int, int]:
    """How many shingles of n a link may lack, and how many of the smallest hashes are looked at first."""
    lacking = n * (100 - percent) // 100
    return lacking, min(n, lacking + 1 + n // 10)


def _dealt(hashes: np.ndarray, owners: np.ndarray, buckets: int) -> tuple[list, list, list]:
    """Hashes and the keys of their texts, packed by bucket. A bucket is a remainder: small hashes are as even."""
    if not len(hashes):
        return [], [], []
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1)).tolist()
    spans = list(zip(cuts, [*cuts[1:], len(order)], strict=True))
    packed = [[x[order[a:b]].tobytes() for a, b in spans] for x in (hashes, owners)]
    return [int(bucket[order[a]]) for a, _ in spans], *packed


def _shared(dealt: DataFrame) -> DataFrame:
    """(key, shared): how many hashes of each text another text has too."""

    def count(table_: pa.Table) -> pa.Table:
        hashes = np.frombuffer(b"".join(table_.column("hashes").to_pylist()), np.uint64)
        owners = np.frombuffer(b"".join(table_.column("owners").to_pylist()), np.int64)
        order = np.lexsort((owners, hashes))
        hashes, owners = hashes[order], owners[order]
        first = np.ones(len(hashes), bool)
        first[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
        hashes, owners = hashes[first], owners[first]
        same = hashes[1:] == hashes[:-1]
        often = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        keys, n = np.unique(owners[often], return_counts=True)
        return pa.table({"key": keys, "shared": n})

    found = dealt.select("bucket", "hashes", "owners").groupBy("bucket").applyInArrow(count, "key long, shared long")
    return found.groupBy("key").agg(F.sum("shared").alias("shared"))


def shingle_counts_and_candidates(docs: DataFrame, percent: int, words: int) -> tuple[DataFrame, DataFrame]:
    """(key, n) of every text, and the keys of texts that may be linked to another text."""
    buckets = max(16, docs.count() // BUCKET_DOCUMENTS)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in slices(batch):
                keys = part.column("key").to_pylist()
                sets = list(shingle_sets(part.column("text"), words))
                new = [i for i, k in enumerate(keys) if k not in seen and not seen.add(k)]
                chosen = [sets[i][: _sizes(len(sets[i]), percent)[1]] for i in new]
                owners = np.repeat(np.array([keys[i] for i in new], np.int64), [len(c) for c in chosen])
                bucket, hashes, owners = _dealt(np.concatenate([np.zeros(0, np.uint64), *chosen]), owners, buckets)
                none = [None] * len(new)
                columns = [
                    pa.array([*none, *bucket], pa.int64()),
                    pa.array([*(keys[i] for i in new), *[None] * len(bucket)], pa.int64()),
                    pa.array([*(len(sets[i]) for i in new), *[None] * len(bucket)], pa.int64()),
                    pa.array([*none, *hashes], pa.binary()),
                    pa.array([*none, *owners], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "key", "n", "hashes", "owners"])

    schema = "bucket long, key long, n long, hashes binary, owners binary"
    found = written(docs.select("text", "key").mapInArrow(read, schema), "shingles")
    counts = found.where("bucket is null").select("key", "n").distinct()
    # The k-th common hash of two texts is among the first (lacking + k) of both, and the smaller text looks at
    # a tenth of at least percent of n more than it may lack.
    least = 1 + F.floor(F.floor(F.col("n") * percent / 100) / 10)
    shared = _shared(found.where("bucket is not null")).join(counts, "key")
    return counts, written(shared.where(F.col("shared") >= least).select("key"), "candidates")


def _mostly_shared(points: DataFrame, percent: int) -> DataFrame:
    """Keys of candidates that have enough shingles in common with the other candidates, all taken together."""
    buckets = max(16, points.count() // (BUCKET_DOCUMENTS // 2))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "shingles", 8 * SLICE_BYTES):
                keys = part.column("key").to_numpy()
                sets = part.column("shingles").to_pylist()
                owners = np.repeat(keys, [len(x) // 8 for x in sets])
                columns = _dealt(np.frombuffer(b"".join(sets), np.uint64), owners, buckets)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["bucket", "hashes", "owners"])

    shared = _shared(points.select("key", "shingles").mapInArrow(deal, "bucket long, hashes binary, owners binary"))
    return shared.join(points.select("key", "n"), "key").where(100 * F.col("shared") >= percent * F.col("n")).select("key").distinct()


def _points(docs: DataFrame, percent: int, words: int) -> DataFrame:
    """Each distinct text with its point, its sorted shingles, and the hashes that a linked text shares."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in slices(batch):
                keys, out = part.column("key").to_pylist(), []
                for key, own in zip(keys, shingle_sets(part.column("text"), words), strict=True):
                    if key not in seen:
                        seen.add(key)
                        point = np.bincount((own >> np.uint64(32)).astype(np.int64) % GROUPS, minlength=GROUPS)
                        first = own[: _sizes(len(own), percent)[0] + 1].astype(np.int64)
                        out.append((key, len(own), point.astype("<i4").tobytes(), own.tobytes(), first))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], ["key", "n", "point", "shingles", "first"])

    schema = "key long, n long, point binary, shingles binary, first array<long>"
    return docs.select("text", "key").mapInArrow(read, schema)


class CountTree:
    """Documents packed into nodes by size and point; each node keeps the largest counts below it."""

    def __init__(self, n: np.ndarray, points: np.ndarray):
        self.order = np.lexsort((*points.T[:4], n))
        self.n, self.points = n[self.order], points[self.order]
        starts = np.arange(0, len(n), NODE_DOCUMENTS)
        self.upper = np.maximum.reduceat(self.points, starts)
        self.least = self.n[starts]

    def near(self, n: int, point: np.ndarray, percent: int) -> np.ndarray:
        """Documents that may be alike: share / (n + m - share) >= percent / 100 needs enough shared counts."""
        need = lambda m: percent * (n + m)
        nodes = np.flatnonzero((100 + percent) * np.minimum(self.upper, point).sum(axis=1) >= need(self.least))
        inside = (nodes[:, None] * NODE_DOCUMENTS + np.arange(NODE_DOCUMENTS)).ravel()
        inside = inside[inside < len(self.n)]
        bound = np.minimum(self.points[inside], point).sum(axis=1)
        return self.order[inside[(100 + percent) * bound >= need(self.n[inside])]]


def link_alike(docs: pa.Table, percent: int) -> list[tuple[int, int]]:
    """Links that connect all alike documents of one or two leaves; connected ones aren't compared again."""
    keys, n = docs.column("key").to_numpy(), docs.column("n").to_numpy()
    points = np.frombuffer(b"".join(docs.column("point").to_pylist()), "<i4").reshape(-1, GROUPS)
    sets = [np.frombuffer(x, np.uint64) for x in docs.column("shingles").to_pylist()]
    # Between two leaves, only pairs with one document of each are new.
    side = docs.column("side").to_numpy()
    one_leaf = (side == side[0]).all()
    tree, group, links = CountTree(n, points), np.arange(len(keys)), []
    for i in range(len(keys)):
        near = tree.near(int(n[i]), points[i], percent)
        near = near[(near > i) & (group[near] != group[i]) & (one_leaf | (side[near] != side[i]))]
        while len(near):
            # One document of each connected group first, then others of the groups that didn't link.
            _, one = np.unique(group[near], return_index=True)
            some, lengths = near[one], n[near[one]]
            members = np.concatenate([sets[j] for j in some])
            at = np.minimum(np.searchsorted(sets[i], members), len(sets[i]) - 1)
            shared = np.add.reduceat((sets[i][at] == members).astype(np.int64), np.cumsum(lengths) - lengths)
            for j in some[100 * shared >= percent * (n[i] + lengths - shared)].tolist():
                links.append((int(keys[i]), int(keys[j])))
                group[group == group[j]] = group[i]
            near = np.delete(near, one)
            near = near[group[near] != group[i]]
    return links


def similar_texts(docs: DataFrame, percent: int, words: int) -> tuple[DataFrame, DataFrame]:
    """(key, n) of every text, and links (a, b) that connect the keys of alike texts."""
    counts, candidates = shingle_counts_and_candidates(docs, percent, words)
    wanted = F.broadcast(candidates) if candidates.count() <= BROADCAST_KEYS else candidates
    points = written(_points(docs.join(wanted, "key", "left_semi"), percent, words), "points")
    points = written(points.join(_mostly_shared(points, percent), "key", "left_semi").dropDuplicates(["key"]), "points")

    # Families: texts that share one of their first hashes, by way of the smallest key that has it.
    hashes = points.select("key", F.explode("first").alias("hash"))
    heads = hashes.groupBy("hash").agg(F.min("key").alias("head"), F.count("*").alias("n")).where("n > 1")
    families = components(hashes.join(heads, "hash").select(F.col("key").alias("a"), F.col("head").alias("b")))

    # Leaves: neighbours in the order of family, size and point. A large family has many, a leaf may hold many families.
    members = points.select("key", "n", "point").join(families.select(F.col("node").alias("key"), F.col("component").alias("family")), "key")
    placed = members.repartitionByRange("family", "n", "point").sortWithinPartitions("family", "n", "point")
    row = F.monotonically_increasing_id()
    leaf = F.shiftright(row, 33) * F.lit(1 << 33) + F.floor(row.bitwiseAND(F.lit((1 << 33) - 1)) / LEAF_DOCUMENTS)
    leaves = written(placed.select("key", "n", "family", leaf.alias("leaf")), "leaves")

    # Two leaves meet if they share a family and hold documents of sizes that can be alike.
    parts = leaves.groupBy("family", "leaf").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    other = parts.select("family", *(F.col(c).alias(f"{c}2") for c in ("leaf", "least", "most")))
    meets = (F.col("leaf") < F.col("leaf2")) & (100 * F.col("most") >= percent * F.col("least2")) & (100 * F.col("most2") >= percent * F.col("least"))
    pairs = parts.join(other, "family").where(meets).select("leaf", "leaf2").distinct()
    pairs = pairs.union(leaves.select("leaf", F.col("leaf").alias("leaf2")).distinct())
    sides = pairs.select("leaf", "leaf2", F.explode(F.array_distinct(F.array("leaf", "leaf2"))).alias("side"))
    docs_of = sides.join(leaves.select("key", F.col("leaf").alias("side")), "side").join(points.drop("first"), "key")

    def link(table_: pa.Table) -> pa.Table:
        found = link_alike(table_, percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return counts, docs_of.groupBy("leaf", "leaf2").applyInArrow(link, "a long, b long")


def near_duplicates(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT, words: int = SHINGLE_WORDS
) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable by links) and ``text_key``.

    Documents are linked when they share ``percent`` or more of the shingles that either has. Documents
    without words are linked with nothing.
    """
    keyed = docs.select(docs[doc_id].alias("doc_id"), text_key(docs[text]).alias("key"), F.coalesce(docs[text], F.lit("")).alias("text"))
    counts, links = similar_texts(keyed, percent, words)
    groups = components(links, sparse=True).select(F.col("node").alias("key"), F.col("component").alias("text_group"))
    ids = keyed.select("doc_id", "key").join(counts, "key").join(groups, "key", "left")
    ids = ids.select("doc_id", "key", F.col("n").alias("n_shingles"), F.coalesce("text_group", "key").alias("text_group"))
    least = ids.groupBy("text_group").agg(F.min("doc_id").alias("first_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("first_id")).otherwise(F.col("doc_id"))
    return ids.join(least, "text_group").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("key").alias("text_key")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of its shingles and the group of near duplicates that it belongs to."""
    return near_duplicates(table(spark, folder, "documents"))
