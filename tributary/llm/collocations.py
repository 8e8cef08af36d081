"""Mine the collocations of each language by dynamic itemset counting.

The corpus is dealt into shards, which are read in turn, over and over. A phrase joins the count as soon as both
phrases one word shorter inside it have reached the threshold, and leaves it after one full cycle, when every shard
has been read for it once. So longer phrases are counted while shorter ones still are, instead of in a pass of their
own for each length.

Which phrases have reached the threshold, and since which step, is kept in a table of ``SLOTS`` bytes addressed by
hash, whatever the size of the corpus. Two phrases in one slot can only let in a phrase too early, which then is
counted in full like any other; none is missed. Counts are kept by the phrases' text.

Only A-Z are lower-cased. Punctuation and line breaks end a piece, and phrases never cross pieces; spaces and tabs
separate words. Null texts are empty, a null language is ``und``. Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.common import slices, table, written
from tributary.llm.shingles import mix, text_bytes, word_hashes
from tributary.session import run_dir

LONGEST = 5
LEAST_COUNT = 100
KEPT = 2000
#: Parts of the corpus that are read in turn; at most 250 // LONGEST, as steps are stored in a byte.
SHARDS = 2
#: Bytes of the table of frequent phrases, which every Python worker holds.
SLOTS = 2**24
#: Bytes of counted phrases that a task holds before it passes them on.
HELD_BYTES = 48_000_000

_NEVER = 255
_BLANK, _BREAK = 0x20, 0x0A
_NORMAL = np.arange(256, dtype=np.uint8)
_NORMAL[0x41:0x5B] += 32
_NORMAL[0x09] = _BLANK
_NORMAL[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = _BREAK
_FACTORS = mix(np.arange(2001, 2001 + LONGEST, dtype=np.uint64)) | np.uint64(1)

_FOUND = "lang string, phrase string, words int, mark long, since int, n long"
_KEYS = ["lang", "phrase", "words", "mark", "since"]


def slot_numbers(marks: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """The two slots of each phrase; ``_new_slots`` computes the same numbers in Spark."""
    return marks & np.uint64(slots - 1), (marks >> np.uint64(32)) & np.uint64(slots - 1)


class Words:
    """The words of a slice of texts: their bytes, hashes, pieces and languages."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        # A line break after each text keeps phrases from crossing into the next one.
        data, offsets = text_bytes(pc.binary_join_element_wise(texts.fill_null(""), "", "\n"))
        data = _NORMAL[data]
        inside = (data != _BLANK) & (data != _BREAK)
        after_word = np.concatenate([[False], inside[:-1]])
        at = np.flatnonzero(inside & ~after_word)
        self.piece = np.cumsum(data == _BREAK, dtype=np.int32)[at]
        self.text = np.searchsorted(offsets, at, "right") - 1
        # Each word followed by one space: phrases are slices of this.
        self.data = data[inside | after_word]
        self.data[self.data == _BREAK] = _BLANK
        self.ends = np.flatnonzero(self.data == _BLANK)
        self.starts = np.concatenate([np.zeros(min(1, len(at)), np.int64), self.ends[:-1] + 1])
        self.langs = langs
        names = langs.unique()
        # Exact names: languages that differ only in case or white space are counted apart.
        own = [int.from_bytes(blake2b(name, digest_size=8).digest(), "little") for name in names.cast(pa.binary()).to_pylist()]
        of_text = np.array(own, np.uint64)[pc.index_in(langs, names).to_numpy(zero_copy_only=False)]
        hashes = word_hashes(self.data, np.array([0, len(self.data)]))[0]
        self.hashes = mix(hashes ^ of_text[self.text])

    def marks(self, at: np.ndarray, words: int) -> np.ndarray:
        """Hashes of the phrases of so many words that start at the given words."""
        total = np.zeros(len(at), np.uint64)
        for k in range(words):
            total += self.hashes[at + k] * _FACTORS[k]
        return mix(total)

    def counts(self, at: np.ndarray, words: int, marks: np.ndarray, since: np.ndarray) -> pa.Table:
        """The distinct phrases among those given, with how often they occur."""
        marks, first, n = np.unique(marks, return_index=True, return_counts=True)
        at = at[first]
        starts, sizes = self.starts[at], self.ends[at + words - 1] - self.starts[at]
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        letters = self.data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
        phrases = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(letters))
        columns = [
            self.langs.take(pa.array(self.text[at])),
            phrases.cast(pa.string()),
            np.full(len(at), words, np.int32),
            marks.view(np.int64),
            since[first].astype(np.int32),
            n.astype(np.int64),
        ]
        return pa.table(columns, [*_KEYS, "n"])


def _count_slice(words: Words, seen: np.ndarray, step: int, shards: int, longest: int) -> Iterator[pa.Table]:
    """Counts of the phrases that take part in this step, for one slice of texts."""
    at = np.arange(len(words.hashes))
    since = np.full(len(at), -1, np.int16)
    if step < shards:
        langs, n = np.unique(words.text, return_counts=True)
        total = pa.table([words.langs.take(pa.array(langs)), [""] * len(n), np.zeros(len(n), np.int32), np.zeros(len(n), np.int64),
                          np.full(len(n), -1, np.int32), n.astype(np.int64)], [*_KEYS, "n"])
        yield total
    for k in range(1, longest + 1):
        marks = words.marks(at, k)
        # A phrase is counted in the ``shards`` steps after the one that let it in.
        now = since >= step - shards
        if now.any():
            yield words.counts(at[now], k, marks[now], since[now])
        if k == longest:
            return
        one, two = slot_numbers(marks, len(seen))
        frequent = np.maximum(seen[one], seen[two])
        reached = np.full(len(words.hashes) + 1, _NEVER, np.uint8)
        # Not before the phrase itself was let in, whatever other phrases put into its slots.
        reached[at] = np.maximum(frequent, since)
        # Both phrases one word shorter, and all words in one piece.
        at = at[(frequent < step) & (reached[at + 1] < step)]
        at = at[words.piece[at] == words.piece[at + k]]
        since = np.maximum(reached[at], reached[at + 1]).astype(np.int16)
        if not len(at):
            return


def _merged(held: list[pa.Table]) -> pa.Table:
    """One row for each phrase of several slices; language and length are part of the hash they are grouped by."""
    rows = pa.concat_tables(held)
    totals = pc.equal(rows["words"], 0)
    phrases = rows.filter(pc.invert(totals))
    _, first, group = np.unique(phrases["mark"].to_numpy(), return_index=True, return_inverse=True)
    n = np.bincount(group, phrases["n"].to_numpy(), len(first)).astype(np.int64)
    summed = phrases.take(pa.array(first)).drop_columns("n").append_column("n", pa.array(n))
    return pa.concat_tables([rows.filter(totals), summed])


def count_shard(texts: DataFrame, seen, step: int, shards: int, longest: int) -> DataFrame:
    """Counts of the phrases that take part in this step; ``seen`` is the broadcast table of slots."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in slices(batch):
                words = Words(part.column("text"), part.column("lang"))
                new = list(_count_slice(words, seen.value, step, shards, longest))
                held += new
                size += sum(t.nbytes for t in new)
                if size > HELD_BYTES:
                    held = [_merged(held)]
                    size = held[0].nbytes
                    if size > HELD_BYTES // 2:
                        yield from held[0].to_batches()
                        held, size = [], 0
        if held:
            yield from _merged(held).to_batches()

    return texts.select("lang", "text").mapInArrow(run, _FOUND)


def _new_slots(phrases: DataFrame, slots: int) -> np.ndarray:
    """The slots of the phrases, as a boolean array: bitmaps of ``slots`` bits in all reach the driver."""
    numbers = [F.col("mark").bitwiseAND(slots - 1), F.shiftright("mark", 32).bitwiseAND(slots - 1)]
    places = phrases.select(F.explode(F.array(*numbers)).alias("slot")).select((F.col("slot") + 1).alias("slot"))
    parts = places.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )
    found = np.zeros(slots, bool)
    for row in parts.collect():
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little").astype(bool)
        start = (row["part"] - 1) * len(bits)
        found[start : start + len(bits)] = bits[: slots - start]
    return found


def frequent_phrases(
    docs: DataFrame,
    *,
    text: str = "text",
    lang: str = "lang",
    longest: int = LONGEST,
    least: int = LEAST_COUNT,
    shards: int = SHARDS,
    slots: int = SLOTS,
) -> DataFrame:
    """Phrases of up to ``longest`` words with at least ``least`` occurrences: (lang, phrase, words, n).

    The empty phrase of zero words holds the number of all words of the language. ``slots`` is a power of two.
    """
    spark = docs.sparkSession
    path = f"{run_dir(spark, 'shards')}/table"
    # Dealt by row, so that copies of a text do not meet in one shard.
    shard = F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int")
    rows = docs.select(F.coalesce(docs[lang], F.lit("und")).alias("lang"), docs[text].alias("text"), shard.alias("shard"))
    rows.where("text IS NOT NULL").write.partitionBy("shard").parquet(path)
    corpus = spark.read.schema("lang string, text string, shard int").parquet(path)

    seen = np.full(slots, _NEVER, np.uint8)
    counts = None
    step, last = 0, -1
    while step < shards or step <= last + shards:
        known = spark.sparkContext.broadcast(seen)
        found = count_shard(corpus.where(F.col("shard") == step % shards), known, step, shards, longest)
        found = found.withColumn("frequent", F.lit(False))
        summed = (found if counts is None else found.unionByName(counts)).groupBy("lang", "phrase", "words").agg(
            F.max("mark").alias("mark"), F.max("since").alias("since"), F.sum("n").alias("n"), F.max("frequent").alias("before")
        )
        enough = F.col("n") >= least
        # A phrase that stays below the threshold is dropped at the end of its cycle.
        stays = enough | (F.col("since") + shards > step) | (F.col("words") == 0)
        counts = written(summed.where(stays).withColumn("frequent", enough), "phrases")
        new = _new_slots(counts.where((F.col("words").between(1, longest - 1)) & F.col("frequent") & ~F.col("before")), slots)
        new &= seen == _NEVER
        if new.any():
            seen = np.where(new, np.uint8(step), seen)
            last = step
        counts = counts.drop("before")
        known.unpersist()
        step += 1
    return counts.where("frequent OR words = 0").select("lang", "phrase", "words", "n")


def score_phrases(phrases: DataFrame, kept: int = KEPT, share: int = 100) -> DataFrame:
    """The best ``kept`` phrases of each language, by how much more often their parts meet than by chance.

    A phrase is as good as its weakest cut in two, the first of equal ones. One that occurs in a longer phrase is left
    out if the longer one has at least ``share`` percent of its occurrences.
    """
    known = phrases.select("lang", F.col("phrase").alias("part"), "n")
    candidates = phrases.where("words >= 2").withColumnRenamed("n", "a")
    cuts = candidates.select("*", F.explode(F.expr("sequence(1, words - 1)")).alias("cut"))
    cuts = cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', cut)"), "rest": F.expr("substring_index(phrase, ' ', cut - words)")})
    totals = phrases.where("words = 0").select("lang", F.col("n").alias("n"))
    parts = (
        cuts.join(known.select("lang", F.col("part").alias("first"), F.col("n").alias("l")), ["lang", "first"])
        .join(known.select("lang", F.col("part").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
        .join(totals, "lang")
    )
    # Decimals of 38 digits hold both products.
    exact = F.expr("(CAST(1000 * a AS DECIMAL(19,0)) * CAST(n AS DECIMAL(19,0))) div (CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(19,0)))")
    scored = parts.withColumn("score", exact).groupBy("lang", "phrase", "words", "a", "n")
    scored = scored.agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))

    # Whatever holds a phrase holds it in a phrase one word longer, which occurs at least as often.
    longer = candidates.where("words >= 3").select(
        "lang", "a", F.explode(F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase")
    )
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * share, F.lit(True)))
    best = alone.select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= kept)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of each language of the documents."""
    return score_phrases(frequent_phrases(table(spark, folder, "documents")))
