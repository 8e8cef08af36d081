"""Find passages of benchmark items in documents with one Aho-Corasick automaton.

Words are runs of ASCII letters, digits and non-ASCII characters, compared with A-Z lower-cased. A window
is any ``window`` consecutive words of an item; an item with fewer words is one window. The automaton holds
all windows and reads each document once; word positions lead back to character offsets of the original.

Null and empty texts have no words and no hits. Repeated documents each get their own row. An item id that
occurs on several rows counts once. An empty benchmark marks nothing.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from tributary.llm.common import map_texts, table, written

WINDOW_WORDS = 10
#: Bytes of benchmark text per automaton (about 60 times that in memory). A larger benchmark is cut into
#: parts of this size, and documents are read once for each part.
PART_BYTES = 1_000_000

_KEPT = frozenset(b"abcdefghijklmnopqrstuvwxyz0123456789") | frozenset(range(128, 256))
#: Maps UTF-8 bytes to lower case and everything outside words to a space.
_NORMAL = bytes(c if c in _KEPT else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

_SPAN = StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])
_FIELDS = [
    StructField("n_words", LongType()),
    StructField("words_hit", ArrayType(_SPAN)),
    StructField("items", ArrayType(StringType())),
    StructField("spans", ArrayType(_SPAN)),
]


def normal_words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMAL).split()


def item_windows(items: list[tuple[str, str]], window: int) -> dict[str, tuple[int, tuple[str, ...]]]:
    """Every window of the items as a padded string, with its number of words and the items that hold it."""
    owners: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        words = normal_words(text or "")
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i : i + window]
            owners.setdefault(f" {b' '.join(part).decode('latin-1')} ", (len(part), set()))[1].add(item)
    return {key: (n, tuple(sorted(ids))) for key, (n, ids) in owners.items()}


def _scanner(windows: dict[str, tuple[int, tuple[str, ...]]]):
    import ahocorasick
    import numpy as np

    automaton = ahocorasick.Automaton()
    for key, value in windows.items():
        automaton.add_word(key, value)
    automaton.make_automaton()

    def scan(text: str) -> tuple[int, list, list[str], list]:
        words = normal_words(text)
        if not words or not windows:
            return len(words), [], [], []
        line = b" %b " % b" ".join(words)
        found = list(automaton.iter(line.decode("latin-1")))
        if not found:
            return len(words), [], [], []
        spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        ends = np.searchsorted(spaces, [end for end, _ in found])
        edge = np.zeros(len(words) + 1, np.int64)
        np.add.at(edge, ends - [n for _, (n, _) in found], 1)
        np.add.at(edge, ends, -1)
        inside = np.concatenate([[0], np.cumsum(edge)[:-1] > 0, [0]])
        runs = np.flatnonzero(np.diff(inside)).reshape(-1, 2).tolist()
        places = [m.span() for m in _WORD.finditer(text)]
        return (
            len(words),
            [{"start": a, "end": b} for a, b in runs],
            sorted({item for _, (_, items) in found for item in items}),
            [{"start": places[a][0], "end": places[b - 1][1]} for a, b in runs],
        )

    return scan


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    *,
    text: str = "text",
    carry: Sequence[str] | None = None,
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Each document with the benchmark passages inside it.

    Columns: ``row`` (the input columns in ``carry``, all if None), ``n_words``, ``words_hit`` (runs of hit
    words, as word numbers, end exclusive), ``items`` (sorted ids) and ``spans`` (the runs as character
    offsets of the original text).
    """
    pairs = items.select(items[item_id].cast("string").alias("id"), F.coalesce(items[item_text], F.lit("")).alias("t"))
    size = pairs.select(F.sum(F.octet_length("t"))).first()[0] or 0
    parts = max(1, -(-size // part_bytes))
    found = None
    for k in range(parts):
        own = pairs if parts == 1 else pairs.where(F.pmod(F.xxhash64("t"), F.lit(parts)) == k)
        windows = docs.sparkSession.sparkContext.broadcast(
            item_windows([(r["id"] or "", r["t"]) for r in own.toLocalIterator()], window)
        )
        if found is None:
            kept = list(docs.columns if carry is None else carry)
            more = [] if parts == 1 or text in kept else [text]
            found = _scan(docs, docs[text], [*kept, *more], windows)
        else:
            found = _merge(found, _scan(found, found["row"][text], None, windows))
        if parts > 1:
            found = written(found, "passages")
    if parts > 1 and carry is not None:
        found = found.withColumn("row", F.struct(*(found["row"][c].alias(c) for c in carry)))
    return found


def _scan(docs, text, carry, windows) -> DataFrame:
    def start():
        scan = _scanner(windows.value)

        def run(texts: list[str]) -> dict[str, list]:
            columns = list(zip(*map(scan, texts), strict=True))
            return dict(zip((f.name for f in _FIELDS), columns, strict=True))

        return run

    return map_texts(docs, text, carry, _FIELDS, start)


def _merge(before: DataFrame, both: DataFrame) -> DataFrame:
    """Join the runs of an earlier part of the benchmark, carried in ``row``, with those of the next."""

    def joined(name: str):
        runs = F.array_sort(F.concat(both["row"][name], both[name]))
        empty = F.array().cast(both.schema[name].dataType)

        def add(done, run):
            last = F.element_at(done, -1)
            grown = F.struct(last["start"].alias("start"), F.greatest(last["end"], run["end"]).alias("end"))
            touches = (F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] >= run["start"])
            return F.when(touches, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(grown))).otherwise(
                F.concat(done, F.array(run))
            )

        return F.aggregate(runs, empty, add).alias(name)

    return both.select(
        both["row"]["row"].alias("row"),
        both["n_words"],
        joined("words_hit"),
        F.array_sort(F.array_union(both["row"]["items"], both["items"])).alias("items"),
        joined("spans"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, the words inside benchmark passages, and a digest of the items found."""
    found = find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"), carry=["doc_id"])
    hit = F.aggregate("words_hit", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
