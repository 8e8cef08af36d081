"""Structured Streaming jobs: watched folders, topics, running counts and idempotent sinks.

Every job takes its source stream (or folder), output path and checkpoint
folder as arguments and returns the started ``StreamingQuery``. Progress and
state live in the checkpoint, so a stopped or failed job restarted on the same
checkpoint resumes without losing or recounting input.

Sinks are exactly-once: Spark's file sink commits each micro-batch in its own
log, and ``foreachBatch`` sinks here write each batch to a folder named by its
batch id, so a replayed batch overwrites its own output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tributary.functions.text import render_pair, words
from tributary.functions.timefn import event_time
from tributary.operators.lateness import expand_copies
from tributary.operators.windows import top_n_per_group, top_n_report
from tributary.sinks.files import part_folders
from tributary.streaming.state import clock_follow_ups, consecutive_failures, count_keys, follow_up_timers, number_on
from tributary.sinks.records import LOAD_COLUMN_SEP, LOAD_NULL, LOAD_ROW_SEP, delimited_record

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str = "append"):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True}))


def wait(query: StreamingQuery) -> None:
    """Block until a query started with an ``availableNow`` trigger has read everything, then stop it."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


_DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on local disk (spills past memory), checkpointed incrementally."""
    for k, v in _DISK_STATE.items():
        spark.conf.set(k, v)


@contextmanager
def disk_state(spark: SparkSession):
    """RocksDB state for the queries started inside the block; the session's settings are restored after.

    A query takes its settings when it starts, so the block only needs to
    cover the ``start``.
    """
    before = {k: spark.conf.get(k, None) for k in _DISK_STATE}
    use_disk_state(spark)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


# --- landing ---------------------------------------------------------------------------------

def land(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Append every row of ``stream`` to files under ``path`` (exactly once per row)."""
    return _writer(stream, checkpoint, trigger).format(fmt).option("path", path).start()


def batch_folder(path: str, batch_id: int) -> str:
    """The folder holding one micro-batch's output below ``path``."""
    return f"{path}/batch_id={batch_id}"


def write_batches(
    stream: DataFrame,
    checkpoint: str,
    write: Callable[[DataFrame, int], None],
    trigger: dict | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Hand each micro-batch and its id to ``write``.

    Writers that overwrite a folder named by the batch id (:func:`batch_folder`)
    make the sink idempotent: a replayed batch gets the same id again.
    """
    return _writer(stream, checkpoint, trigger, mode).foreachBatch(write).start()


def upsert_changes(
    stream: DataFrame, keys: Sequence[str], path: str, checkpoint: str, trigger: dict | None = None, snapshot_every: int = 50
) -> StreamingQuery:
    """Keep a keyed table current from an update-mode aggregate; :func:`read_current` gives the latest row per key.

    Each batch's changed rows are stored under its batch id. Every
    ``snapshot_every`` batches the whole table is stored too, so that readers
    need the last snapshot and the changes since, however long the job runs.
    """
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(f"{path}/changes", batch_id))
        if (batch_id + 1) % snapshot_every == 0:
            table = read_current(spark, path, keys, before=batch_id)
            table.write.mode("overwrite").parquet(batch_folder(f"{path}/snapshots", batch_id))

    return write_batches(stream, checkpoint, write, trigger, mode="update")


def _batch_of(folder: str) -> int:
    return int(folder.rsplit("=", 1)[1])


def read_current(spark: SparkSession, path: str, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """The current table of :func:`upsert_changes`: for each key, its row from the latest batch.

    ``before`` leaves out snapshots from that batch on.
    """
    snapshots = [f for f in part_folders(spark, f"{path}/snapshots", complete=True) if before is None or _batch_of(f) < before]
    last = max(snapshots, key=_batch_of, default=None)
    since = [f for f in part_folders(spark, f"{path}/changes") if last is None or _batch_of(f) > _batch_of(last)]
    parts = [spark.read.option("basePath", f"{path}/changes").parquet(*since)] if since else []
    if last:
        parts.append(spark.read.option("basePath", f"{path}/snapshots").parquet(last))
    changes = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return changes.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


# --- stateful running counts -----------------------------------------------------------------

#: Groups of keys that share one entry of the state. Calling Python for every key takes far longer than counting, while
#: an entry is saved anew whenever one of its keys occurs, so it should stay small: 20 million keys make 150 an entry.
KEY_GROUPS = 2**17


def running_counts(stream: DataFrame, key: Column | str, groups: int = KEY_GROUPS) -> DataFrame:
    """Every row of ``stream`` with the running count of its key: a key seen n times gives 1..n.

    Each task counts its keys first, so that a frequent key sends few rows to
    its state, which holds one total per key, in ``groups`` groups by hash. The state gives the first and last
    of a key's new numbers; these are spread over tasks, then written out. A job must be restarted with the
    number of groups it began with.
    """
    k = F.col(key) if isinstance(key, str) else key
    partial = stream.select(k.alias("key")).mapInArrow(count_keys, "key string, n long")
    grouped = partial.withColumn("group", F.pmod(F.xxhash64("key"), F.lit(groups))).groupBy("group")
    numbers = grouped.applyInPandasWithState(
        number_on,
        outputStructType="key string, first long, last long",
        stateStructType="keys array<string>, totals array<long>",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    return expand_copies(numbers, "first", "last", "count", ["key"])


def running_word_counts(lines: DataFrame, text: str = "value") -> DataFrame:
    """Every word occurrence of a line stream with its running count, as (word, count)."""
    occ = lines.select(F.explode(words(text)).alias("word"))
    return running_counts(occ, "word").withColumnRenamed("key", "word")


def running_line_counts(lines: DataFrame, text: str = "value") -> DataFrame:
    """Every non-null whole line of a stream with its running count, as (line, count)."""
    occ = lines.filter(F.col(text).isNotNull()).select(F.col(text).alias("line"))
    return running_counts(occ, "line").withColumnRenamed("key", "line")


def write_counts_and_lines(stream: DataFrame, path: str, checkpoint: str, key: str, trigger: dict | None = None) -> StreamingQuery:
    """Store (key, count) rows under ``path/rows`` and their ``(key,count)`` text lines under ``path/lines``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.write.mode("overwrite").parquet(batch_folder(f"{path}/rows", batch_id))
            lines = batch.select(render_pair(key, "count").alias("value"))
            lines.write.mode("overwrite").option("lineSep", "\n").text(batch_folder(f"{path}/lines", batch_id))
        finally:
            batch.unpersist()

    return write_batches(stream, checkpoint, write, trigger)


# --- load batches ----------------------------------------------------------------------------

def load_batches(stream: DataFrame, columns: Sequence[str], path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Load a stream batch by batch in the warehouse stream-load format (0x01 / 0x02, ``\\N`` null).

    Each batch's body goes to the folder of its batch id, part ``rows``; a
    replayed batch replaces its own body, so it adds no rows. Rows the format
    cannot hold (a separator inside a value, or the text ``\\N``) go to part
    ``rejected`` as JSON.
    """
    values = [F.col(c).cast("string") for c in columns]
    clashes = [v.contains(LOAD_COLUMN_SEP) | v.contains(LOAD_ROW_SEP) | (v == LOAD_NULL) for v in values]
    rejected = F.array_contains(F.array(*(F.coalesce(c, F.lit(False)) for c in clashes)), True)

    def write(batch: DataFrame, batch_id: int) -> None:
        # the text writer ends every record with the 0x02 row separator
        record = delimited_record(list(columns), LOAD_COLUMN_SEP, LOAD_NULL)
        body = batch.select(
            F.when(rejected, F.to_json(F.struct(*columns))).otherwise(record).alias("value"),
            F.when(rejected, "rejected").otherwise("rows").alias("part"),
        )
        body.write.mode("overwrite").partitionBy("part").option("lineSep", LOAD_ROW_SEP).text(batch_folder(path, batch_id))

    return write_batches(stream, checkpoint, write, trigger or {"processingTime": "10 seconds"})


def loaded_records(spark: SparkSession, path: str) -> DataFrame:
    """Every loaded record as text, without its row separator."""
    records = spark.read.option("lineSep", LOAD_ROW_SEP).option("recursiveFileLookup", "true").text(path)
    # by path: batches without rows have no folder from which a column could come
    return records.filter(F.col("_metadata.file_path").contains("/part=rows/")).select("value")


def read_loaded(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The rows of every loaded batch, decoded from the stream-load format (``\\N`` back to null)."""
    recs = loaded_records(spark, path)
    parts = F.split(F.col("value"), LOAD_COLUMN_SEP, -1)
    cols = []
    for i, c in enumerate(columns):
        v = F.get(parts, i)
        cols.append(F.when(v != F.lit(LOAD_NULL), v).alias(c))
    return recs.select(*cols)


# --- merge into a keyed table ----------------------------------------------------------------

def merge_new_rows(
    stream: DataFrame, keys: Sequence[str], path: str, checkpoint: str, trigger: dict | None = None, growing: str | None = None
) -> StreamingQuery:
    """Append only rows whose ``keys`` are not yet in the table under ``path``.

    Each batch is de-duplicated on ``keys`` and anti-joined with what earlier
    batches stored; a replayed batch replaces its own folder and is compared
    with the other batches only, so reruns and restarts add nothing. ``growing``
    names a key column that rises as rows arrive, such as a log offset: then only
    stored rows within the batch's own span of it are read.
    """
    spark = stream.sparkSession
    keys = list(keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(keys)
        earlier = [f for f in part_folders(spark, path) if f != batch_folder(path, batch_id)]
        if earlier:
            stored = spark.read.option("basePath", path).parquet(*earlier).select(*keys)
            if growing:
                span = batch.agg(F.min(growing).alias("lo"), F.max(growing).alias("hi")).first()
                stored = stored.filter(F.col(growing).between(span["lo"], span["hi"]))
            fresh = fresh.join(stored, keys, "left_anti")
        fresh.write.mode("overwrite").parquet(batch_folder(path, batch_id))

    return write_batches(stream, checkpoint, write, trigger)


# --- event-time windows on a stream ----------------------------------------------------------

def stream_window_counts(
    clicks: DataFrame,
    key: str = "url",
    ts_ms: str = "ts_ms",
    size: str = "10 seconds",
    slide: str = "5 seconds",
    delay: str = "1 millisecond",
) -> DataFrame:
    """Windowed counts per key on a stream, each window emitted once after the watermark passes it.

    ``delay`` of 1 ms is an in-order watermark: the largest event time seen
    minus 1 ms. Rows behind the watermark are dropped.
    """
    timed = clicks.filter(F.col(ts_ms).isNotNull()).withColumn("event_time", event_time(ts_ms))
    counts = (
        timed.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", size, slide).alias("w"), F.col(key))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counts.select(
        F.unix_millis(F.col("w.start")).alias("window_start_ms"),
        F.unix_millis(F.col("w.end")).alias("window_end_ms"),
        key,
        "count",
    )


def stream_top_n(counts: DataFrame, path: str, checkpoint: str, n: int = 2, key: str = "url", trigger: dict | None = None) -> StreamingQuery:
    """Rank each closed window's counts once (count descending, key ascending) and keep the top ``n``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        top = top_n_per_group(batch, ["window_start_ms"], "count", key, n)
        top.write.mode("overwrite").parquet(batch_folder(path, batch_id))

    return write_batches(counts, checkpoint, write, trigger)


def report_top_pages(clicks: DataFrame, path: str, checkpoint: str, n: int = 2, trigger: dict | None = None) -> StreamingQuery:
    """Rank the pages of each sliding window once it has closed, and write its report.

    The ranks go to ``path/top`` and a block of text for each window to ``path/reports``. Both are stored by batch, so
    a replayed batch writes no second block.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        top = top_n_per_group(batch, ["window_start_ms"], "count", "url", n)
        top.write.mode("overwrite").parquet(batch_folder(f"{path}/top", batch_id))
        blocks = top_n_report(batch.sparkSession.read.schema(top.schema).parquet(batch_folder(f"{path}/top", batch_id)))
        # blocks end in a line break, so an empty line comes between them
        blocks.select("report").write.mode("overwrite").option("lineSep", "\n").text(batch_folder(f"{path}/reports", batch_id))

    return write_batches(stream_window_counts(clicks), checkpoint, write, trigger)


def stream_event_timers(clicks: DataFrame, key: str = "user", ts_ms: str = "ts_ms", delay_ms: int = 10_000,
                        delay: str = "1 millisecond") -> DataFrame:
    """Follow-ups ``delay_ms`` of event time after each click, per key, fired as the watermark reaches them.

    Output rows (key, fire_ts_ms) in append mode; equal deadlines of a key
    fire once. ``delay`` is the watermark's disorder tolerance (1 ms: in order).
    Deadlines still ahead of the watermark when a finite input ends stay pending.
    """
    timed = clicks.filter(F.col(ts_ms).isNotNull()).select(
        F.col(key).alias("key"), F.col(ts_ms).alias("ts_ms"), event_time(ts_ms).alias("event_time")
    )
    return (
        timed.withWatermark("event_time", delay)
        .groupBy("key")
        .applyInPandasWithState(
            follow_up_timers(delay_ms),
            outputStructType="key string, fire_ts_ms long",
            stateStructType="pending array<long>",
            outputMode="append",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )
        .withColumnRenamed("key", key)
    )


def stream_clock_timers(rows: DataFrame, seq: str = "seq", delay_ms: int = 10_000, groups: int = 1024) -> DataFrame:
    """Every row's arrival by the machine clock, and its follow-up ``delay_ms`` later, on a stream.

    Output (kind, seq, arrival_ms, clock_ms): ``event`` rows at once, ``timer``
    rows by the first batch that starts after the delay. Rows wait in ``groups``
    groups by hash, so no user's rows wait in one place. Needs a trigger that goes on
    without new input (see :func:`finish_timers`).
    """
    # as text, so that nulls and large numbers pass through pandas unchanged
    keyed = rows.select(F.pmod(F.xxhash64(seq), F.lit(groups)).alias("g"), F.col(seq).cast("string").alias("seq"))
    timed = keyed.groupBy("g").applyInPandasWithState(
        clock_follow_ups(delay_ms),
        outputStructType="kind string, seq string, arrival_ms long, clock_ms long",
        stateStructType="seqs array<string>, arrivals array<long>",
        outputMode="append",
        timeoutConf=GroupStateTimeout.ProcessingTimeTimeout,
    )
    return timed.withColumn("seq", F.col("seq").cast(rows.schema[seq].dataType))


def finish_timers(query: StreamingQuery, delay_ms: int) -> None:
    """Let a query with wall-clock timers read all its input and fire its timers, then stop it.

    All timers have fired once a batch without input started ``delay_ms`` after the last batch with input ended.
    """
    fired, due = False, None
    while not fired:
        if query.awaitTermination(1):
            raise RuntimeError(f"streaming query ended early: {query.exception()}")
        for p in query.recentProgress:
            started = datetime.fromisoformat(p["timestamp"])
            if p["numInputRows"]:
                due = started + timedelta(milliseconds=p["durationMs"]["triggerExecution"] + delay_ms)
                fired = False
            elif due is None or started > due:
                fired = True
    query.stop()


def stream_fail_runs(logins: DataFrame, run: int = 3, fail: str = "fail", delay: str = "1 millisecond") -> DataFrame:
    """Every ``run`` consecutive login events of a user that are all failures, on a stream.

    Rows behind the in-order watermark are dropped; keyed state holds each
    user's last ``run - 1`` events. Output: user_id, first_seq and the step times.
    """
    timed = logins.filter(F.col("ts_ms").isNotNull()).select(
        "user_id", "seq", "event_type", "ts_ms", event_time("ts_ms").alias("event_time")
    )
    steps = ", ".join(f"step{i + 1}_ts long" for i in range(run))
    return (
        timed.withWatermark("event_time", delay)
        .groupBy("user_id")
        .applyInPandasWithState(
            consecutive_failures(run, fail),
            outputStructType=f"user_id string, first_seq long, {steps}",
            stateStructType="last array<array<long>>",
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )


def replay_to_end(read: Callable[[], DataFrame], rows: str, job: Callable[[DataFrame], StreamingQuery], closing: DataFrame) -> None:
    """Run ``job`` over the files below ``rows`` and let it finish what still waits for event time.

    A stream never ends by itself, so state that waits for the watermark would stay. ``closing`` is a row later than
    all others, which the job must ignore; it is delivered after them, twice, since a watermark takes effect one batch
    after the row that moved it. ``read`` opens the stream.
    """
    wait(job(read()))
    for _ in range(2):
        closing.coalesce(1).write.mode("append").parquet(rows)
        wait(job(read()))
