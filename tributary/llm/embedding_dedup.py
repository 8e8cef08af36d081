"""Link embeddings that are nearly equal, by NN-descent on a neighbour graph.

Only vectors with the same label are compared, by cosine in double precision. The graph starts from random
hyperplanes: vectors on the same side of all of them are compared, and each keeps its nearest neighbours, close
or not. Each round then joins every vector's neighbours with each other, as neighbours of neighbours are likely
close, until hardly a list changes. Neighbours that are close enough are links, and links connect groups.
Where a vector's whole list is links, further links may have found no place: such vectors get a second list, for
vectors outside their group, until no two groups have a link.
Lists are enlarged to the whole group at the end, where every pair is compared. An audit compares sampled vectors
with all others; while too small a share of a vector's true links was found on average, the search goes on from new
hyperplanes with lists twice as long, which end in comparing everything.

Vectors that are null, empty, zero or hold null or non-finite components link with nothing, nor do vectors
without a label. Equal vectors are searched for as one and link with each other. An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.common import table, written
from tributary.llm.graph import components

COSINE = 0.93
NEIGHBOURS = 10
#: Vectors that share a side of all hyperplanes, about; and sets of hyperplanes to start from.
CELL_VECTORS = 500
STARTS = 4
#: The search ends when no larger share of the neighbours changed in a round.
SETTLED = 0.001
#: Vectors of a group that are compared with as many others in one task.
BLOCK_VECTORS = 2000
#: Vectors with links that an audit needs, vectors it compares with all at once, and at most in total.
AUDITED = 200
AUDIT_STEP = 2000
AUDIT_MOST = 20_000
#: The share of a vector's links that must be found on average.
RECALL = 0.98

_EDGES = "a long, b long, cosine double"


def _unit(column) -> np.ndarray:
    """Rows of equal length as unit vectors in double precision."""
    x = np.array(pc.list_flatten(column), np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _edges(a, b, cosine) -> pa.Table:
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "cosine": pa.array(cosine, pa.float64())})


def _nearest(keys: np.ndarray, group: np.ndarray, x: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The k nearest of each vector outside its group, in random halves where there are many."""
    if len(keys) > 4 * CELL_VECTORS:
        side = x @ np.random.default_rng(len(keys)).standard_normal(x.shape[1])
        order = np.argsort(side, kind="stable")
        half = len(keys) // 2
        return [e for part in (order[:half], order[half:]) for e in _nearest(keys[part], group[part], x[part], k)]
    near = x @ x.T
    near[group[:, None] == group] = -2
    i, j = np.nonzero(_largest(near, k) & (near > -2))
    return [(keys[i], keys[j], near[i, j])]


def _largest(near: np.ndarray, k: int) -> np.ndarray:
    """Where the k largest values of each row are."""
    if near.shape[1] <= k:
        return np.ones(near.shape, bool)
    return near >= -np.partition(-near, k - 1, axis=1)[:, k - 1 : k]


def _shortened(a: np.ndarray, b: np.ndarray, cosine: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest different neighbours b of each a."""
    order = np.lexsort((-cosine, b, a))
    a, b, cosine = a[order], b[order], cosine[order]
    first = np.ones(len(a), bool)
    first[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    a, b, cosine = a[first], b[first], cosine[first]
    order = np.lexsort((b, -cosine, a))
    a, b, cosine = a[order], b[order], cosine[order]
    near = np.arange(len(a)) - np.searchsorted(a, a) < k
    return a[near], b[near], cosine[near]


def _start(nodes: DataFrame, seed: int, k: int) -> DataFrame:
    """Neighbours among the vectors on the same side of random hyperplanes; more of them for larger labels."""
    sizes = nodes.groupBy("part").agg(F.count("*").alias("n"))
    planes = F.least(F.lit(40), F.greatest(F.lit(0), F.ceil(F.log2(F.col("n") / CELL_VECTORS)))).cast("int")
    rows = nodes.join(sizes.select("part", planes.alias("planes")), "part").withColumn(
        "start", F.explode(F.array(*(F.lit(seed * STARTS + i) for i in range(STARTS))))
    )

    def side(batches):
        for batch in batches:
            starts, planes = (batch.column(c).to_numpy() for c in ("start", "planes"))
            sizes = pc.list_value_length(batch.column("vector")).to_numpy()
            cells = np.zeros(len(starts), np.int64)
            for start, size in set(zip(starts.tolist(), sizes.tolist(), strict=True)):
                own = np.flatnonzero((starts == start) & (sizes == size))
                above = _unit(batch.column("vector").take(pa.array(own))) @ _normals(start, size).T > 0
                used = np.arange(above.shape[1]) < planes[own][:, None]
                cells[own] = (above & used) @ (1 << np.arange(above.shape[1]))
            yield batch.append_column("cell", pa.array(cells, pa.int64()))

    celled = rows.mapInArrow(side, f"{_ddl(rows)}, cell long")
    # Hyperplanes do not part a dense family; chance does, and the later rounds bring its parts together.
    cell = ["part", "start", "cell"]
    crowded = celled.groupBy(*cell).agg(F.count("*").alias("n")).where(F.col("n") > 4 * CELL_VECTORS)
    share = F.ceil(F.col("n") / (4 * CELL_VECTORS))
    celled = celled.join(crowded, cell, "left").withColumn("share", F.coalesce(F.pmod(F.xxhash64("node", "start"), share), F.lit(0)))

    def link(rows: pa.Table) -> pa.Table:
        found = _nearest(rows.column("node").to_numpy(), rows.column("group").to_numpy(), _unit(rows.column("vector")), k)
        return _edges(*_shortened(*(np.concatenate(c) for c in zip(*found, strict=True)), k))

    return celled.select(*cell, "share", "node", "group", "vector").groupBy(*cell, "share").applyInArrow(link, _EDGES)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


_planes: dict[tuple[int, int], np.ndarray] = {}


def _normals(start: int, size: int) -> np.ndarray:
    if (start, size) not in _planes:
        _planes[start, size] = np.random.default_rng([start, size]).standard_normal((40, size))
    return _planes[start, size]


def _best(edges: DataFrame, k: int) -> DataFrame:
    """The k nearest neighbours of each node; an edge is new unless it was in the list before."""
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
    edges = edges.repartition("a").groupBy("a", "b").agg(F.max("cosine").alias("cosine"), F.min("new").alias("new"))
    return edges.withColumn("rank", rank).where(F.col("rank") <= k).drop("rank")


def _descend(start: DataFrame, nodes: DataFrame, groups: int, k: int, beside: DataFrame | None = None) -> DataFrame:
    """The neighbour lists after joining neighbours until hardly a list changes."""
    graph = written(_best(start.select("a", "b", "cosine", F.lit(True).alias("new")), k), "neighbours")
    while graph.agg(F.count_if("new") > SETTLED * F.count("*")).first()[0]:
        found = _join_neighbours(graph, nodes, groups, k, beside).withColumn("new", F.lit(True))
        graph = written(_best(graph.withColumn("new", F.lit(False)).unionByName(found), k), "neighbours")
    return graph


def _join_neighbours(graph: DataFrame, nodes: DataFrame, groups: int, k: int, beside: DataFrame | None) -> DataFrame:
    """Pairs of each vector's neighbours, to and from which there is an edge, that are nearer than their lists reach.

    Pairs that met at the same vector before are left out. Edges in ``beside`` lead to neighbours, but are in no list.
    """
    edges = graph.select("a", "b", "new")
    if beside is not None:
        edges = edges.union(beside.select("a", "b", F.lit(False)))
    around = edges.union(edges.select("b", "a", "new")).union(edges.select("a", "a", F.lit(False))).toDF("centre", "node", "new")
    around = around.repartition("centre").groupBy("centre", "node").agg(F.max("new").alias("new"))
    changed = around.withColumn("changed", F.max("new").over(Window.partitionBy("centre"))).where("changed").drop("changed")
    reach = graph.groupBy(F.col("a").alias("node")).agg(F.when(F.count("*") >= k, F.min("cosine")).alias("reach"))
    known = nodes.join(reach, "node", "left").select("node", "group", "vector", F.coalesce("reach", F.lit(-2.0)).alias("reach"))
    rows = changed.join(known, "node")
    rows = rows.withColumn("task", F.pmod(F.xxhash64("centre"), F.lit(groups))).withColumn("new", F.col("new").cast("int"))

    def link(rows: pa.Table) -> pa.Table:
        centre, keys, group, reach, new = (rows.column(c).to_numpy() for c in ("centre", "node", "group", "reach", "new"))
        order = np.argsort(centre, kind="stable")
        lengths = pc.list_value_length(rows.column("vector")).to_numpy()
        place, units = np.zeros(len(keys), np.int64), {}
        for size in np.unique(lengths):
            own = np.flatnonzero(lengths == size)
            place[own] = np.arange(len(own))
            units[size] = _unit(rows.column("vector").take(pa.array(own)))
        out = []
        for own in np.split(order, np.flatnonzero(np.diff(centre[order])) + 1):
            x = units[lengths[own[0]]][place[own]]
            for part in np.array_split(np.arange(len(own)), 1 + len(own) // 1000):
                mine = own[part]
                near = x[part] @ x.T
                near[(group[mine][:, None] == group[own]) | (new[mine][:, None] + new[own] == 0)] = -2
                i, j = np.nonzero((near > reach[mine][:, None]) & _largest(near, k))
                out.append((keys[mine[i]], keys[own[j]], near[i, j]))
        return _edges(*_shortened(*(np.concatenate(c) for c in zip(*out, strict=True)), k))

    return rows.groupBy("task").applyInArrow(link, _EDGES)


def _count_links(members: DataFrame, cosine: float, groups: int) -> DataFrame:
    """(node, linked): for each vector, how many vectors of its whole group are close, copies included."""
    size = members.groupBy("component").agg(F.count("*").alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK_VECTORS).cast("int")
    rows = members.join(size, "component").withColumn("blocks", blocks)
    rows = rows.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    # Small groups share tasks; each two blocks of a large one meet in a task of their own.
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(groups))).otherwise(F.col("component"))
    left = rows.select("*", F.col("own").alias("i"), every.alias("j"), F.lit(0).alias("side"))
    right = rows.where("blocks > 1").select("*", every.alias("i"), F.col("own").alias("j"), F.lit(1).alias("side"))
    both = left.unionByName(right).withColumn("task", task)

    def count(rows: pa.Table) -> pa.Table:
        keys, group, copies, side = (rows.column(c).to_numpy() for c in ("node", "component", "copies", "side"))
        linked = np.zeros(len(keys), np.int64)
        order = np.lexsort((side, group))
        for own in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            x = _unit(rows.column("vector").take(pa.array(own)))
            query, other = side[own] == 0, side[own] == (1 if side[own].any() else 0)
            for part in np.array_split(np.flatnonzero(query), 1 + query.sum() // 500):
                near = x[part] @ x[other].T >= cosine
                near |= keys[own[part]][:, None] == keys[own[other]]  # itself, whatever the rounding
                linked[own[part]] = near @ copies[own[other]]
        return pa.table({"node": keys[side == 0], "linked": linked[side == 0]})

    found = both.select("task", "i", "j", "side", "node", "component", "copies", "vector")
    return found.groupBy("task", "i", "j").applyInArrow(count, "node long, linked long").groupBy("node").agg(F.sum("linked").alias("linked"))


def _recall(nodes: DataFrame, counts: DataFrame, cosine: float) -> float:
    """The average share of a vector's links to others that was found, over sampled vectors that have any."""
    steps = max(1, nodes.count() // AUDIT_STEP)
    shares: list[float] = []
    for step in range(min(steps, AUDIT_MOST // AUDIT_STEP)):
        sample = nodes.where(F.pmod(F.xxhash64("node", F.lit(1)), F.lit(steps)) == step)
        found = F.coalesce(F.col("linked") - F.col("copies"), F.lit(0)).alias("found")
        queries = sample.join(counts, "node", "left").select("node", "part", "vector", found).collect()
        true = _true_links(nodes, [(r["node"], r["part"], r["vector"]) for r in queries], cosine)
        shares += [r["found"] / true[r["node"]] for r in queries if true.get(r["node"])]
        if len(shares) >= AUDITED:
            break
    return float(np.mean(shares)) if shares else 1.0


def _true_links(nodes: DataFrame, queries: list[tuple[int, int, list[float]]], cosine: float) -> dict[int, int]:
    """How many vectors are close to each of some, leaving out the vector itself and its copies."""
    known = nodes.sparkSession.sparkContext.broadcast(queries)

    def count(batches):
        by_part: dict[int, list] = {}
        for node, part, x in known.value:
            by_part.setdefault(part, []).append((node, x))
        mine = {p: (np.array([n for n, _ in q]), _unit(pa.array([x for _, x in q]))) for p, q in by_part.items()}
        total = {p: np.zeros(len(q), np.int64) for p, q in by_part.items()}
        for batch in batches:
            part, keys, copies = (batch.column(c).to_numpy() for c in ("part", "node", "copies"))
            for p in mine.keys() & set(part.tolist()):
                of_part = np.flatnonzero(part == p)
                for own in np.array_split(of_part, 1 + len(of_part) // 1000):
                    near = mine[p][1] @ _unit(batch.column("vector").take(pa.array(own))).T >= cosine
                    near &= mine[p][0][:, None] != keys[own]
                    total[p] += near @ copies[own]
        for p, n in total.items():
            yield pa.RecordBatch.from_arrays([pa.array(mine[p][0]), pa.array(n)], ["node", "n"])

    counted = nodes.select("node", "part", "copies", "vector").mapInArrow(count, "node long, n long")
    return {r["node"]: r["n"] for r in counted.where("n > 0").groupBy("node").agg(F.sum("n").alias("n")).collect()}


def link_embeddings(
    vectors: DataFrame,
    *,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    cosine: float = COSINE,
    neighbours: int = NEIGHBOURS,
    recall: float = RECALL,
) -> DataFrame:
    """Per vector: ``vec_id``, ``n_links``, ``component_id`` (the smallest id reachable by links) and ``kept``."""
    x = F.col("x")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))) & F.exists(x, lambda v: v != 0)
    usable = F.coalesce(F.col("label").isNotNull() & (F.size(x) > 0) & sound, F.lit(False))
    rows = vectors.select(vectors[vec_id].alias("vec_id"), vectors[embedding].cast("array<double>").alias("x"), vectors[label].alias("label"))
    rows = rows.withColumn("node", F.when(usable, F.xxhash64("label", "x")))
    part = F.xxhash64("label", F.size("x")).alias("part")
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.first(part).alias("part"), F.first("x").alias("vector"), F.count("*").alias("copies")
    )
    nodes = written(nodes, "vectors")
    groups = max(8, nodes.count() // BLOCK_VECTORS)

    alone = nodes.withColumn("group", F.col("node"))
    graph, seed = None, 0
    while True:
        start = _start(alone, seed, neighbours)
        graph = _descend(start if graph is None else start.union(graph.select("a", "b", "cosine")), alone, groups, neighbours)
        links = graph.where(F.col("cosine") >= cosine).select("a", "b")
        grouped = components(links)
        full = graph.groupBy(F.col("a").alias("node")).agg(F.count("*").alias("n"), F.min("cosine").alias("least"))
        full = full.where((F.col("n") >= neighbours) & (F.col("least") >= cosine))
        # A link that is in neither list joins two vectors whose lists are full of links.
        full = written(nodes.join(full, "node", "left_semi"), "full-lists")
        while not full.isEmpty():
            apart = full.join(grouped.select("node", F.col("component").alias("group")), "node")
            inside = links.join(full.select(F.col("node").alias("a")), "a", "left_semi").join(full.select(F.col("node").alias("b")), "b", "left_semi")
            more = _descend(_start(apart, seed, neighbours), apart, groups, neighbours, inside).where(F.col("cosine") >= cosine)
            if more.isEmpty():
                break
            links = written(links.unionByName(more.select("a", "b")), "links")
            grouped = components(links)
        members = nodes.join(grouped, "node")
        counts = written(_count_links(members, cosine, groups), "links")
        if _recall(nodes, counts, cosine) >= recall:
            break
        seed, neighbours = seed + 1, 2 * neighbours

    groups_of = rows.select("vec_id", "node").join(nodes.select("node", "copies"), "node", "left").join(grouped, "node", "left").join(counts, "node", "left")
    groups_of = groups_of.withColumn("component", F.coalesce("component", "node"))
    least = groups_of.where("node is not null").groupBy("component").agg(F.min("vec_id").alias("least"))
    component = F.coalesce("least", "vec_id")
    return groups_of.join(least, "component", "left").select(
        "vec_id",
        (F.coalesce("linked", "copies", F.lit(1)) - 1).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near duplicates and the group that they form."""
    return link_embeddings(table(spark, folder, "embeddings"))
