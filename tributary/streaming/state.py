"""Per-key state functions that run in Python workers.

This module is pickled by value (see ``register_pickle_by_value`` below), so
executors need pandas and pyarrow but not this package installed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState


HELD_BYTES = 64 * 2**20  # distinct keys and counts a task holds before it passes them on


def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct key (the only column) of a task's rows with its count ``n``; a key may come more than once."""
    held, size = [], 0
    for batch in batches:
        counts = batch.column(0).value_counts()
        held.append(pa.table({"key": counts.field(0), "n": counts.field(1)}))
        size += held[-1].nbytes
        if size > HELD_BYTES:
            merged = _merge_counts(held)
            held, size = [merged], merged.nbytes
            if size > HELD_BYTES // 2:
                yield from merged.to_batches()
                held, size = [], 0
    if held:
        yield from _merge_counts(held).to_batches()


def _merge_counts(tables: list[pa.Table]) -> pa.Table:
    merged = pa.concat_tables(tables).group_by("key").aggregate([("n", "sum")])
    return merged.select(["key", "n_sum"]).rename_columns(["key", "n"])


def number_on(group: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Number the new rows of a group's keys on from the totals in its state: first and last number of each key."""
    totals = dict(zip(*state.get, strict=True)) if state.exists else {}
    before = {}
    for pdf in batches:
        for key, n in zip(pdf["key"].tolist(), pdf["n"].tolist(), strict=True):
            total = totals.get(key, 0)
            before.setdefault(key, total)
            totals[key] = total + n
    state.update((list(totals), list(totals.values())))
    yield pd.DataFrame({"key": list(before), "first": [n + 1 for n in before.values()], "last": [totals[k] for k in before]})


INT_MIN = -(2**31)


def in_order(batches: Iterator[pd.DataFrame], by: list[str]) -> pd.DataFrame:
    """All of a key's rows in a micro-batch, sorted as a whole.

    Spark hands them over in chunks of ``spark.sql.execution.arrow.maxRecordsPerBatch`` rows at most, in no order.
    """
    return pd.concat(list(batches), ignore_index=True).sort_values(by, kind="stable")


def rising_runs(delay_s: int, message: str, by_clock: bool = False):
    """Per-sensor state function: alert on rising runs.

    State per sensor: last level, whether a rising run is open, its first
    reading (seq, ts_s) and whether it has alerted. A run opens on the first
    rise, ends on the next flat or falling reading (alerting then if that
    reading came after the deadline) and alerts when event time passes its
    deadline; it alerts at most once. Output: (id, alert_ts_s, message).
    With ``by_clock`` a reading's time is the machine clock at its arrival.
    """

    def fn(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        sid = key[0]
        if state.exists:
            last, is_open, start_seq, start_ts, fired = state.get
        else:
            last, is_open, start_seq, start_ts, fired = None, False, None, None, False
        alerts = []
        if state.hasTimedOut:
            if is_open and not fired:
                alerts.append((start_seq, start_ts + delay_s))
                fired = True
            state.update((last, is_open, start_seq, start_ts, fired))
            yield _alert_rows(sid, alerts, message)
            return
        pdf = in_order(batches, ["seq"])
        now_ms = state.getCurrentProcessingTimeMs() if by_clock else state.getCurrentWatermarkMs()
        times = [now_ms // 1000] * len(pdf) if by_clock else pdf["ts_s"]
        for seq, ts_s, vc in zip(pdf["seq"], times, pdf["vc"]):
            rise = vc > (INT_MIN if last is None else last)
            if rise and not is_open:
                is_open, start_seq, start_ts, fired = True, int(seq), int(ts_s), False
            elif not rise and is_open:
                if not fired and ts_s > start_ts + delay_s:
                    alerts.append((start_seq, start_ts + delay_s))
                is_open, fired = False, False
            last = int(vc)
        if is_open and not fired:
            deadline_ms = (start_ts + delay_s) * 1000 + 1
            if by_clock:
                state.setTimeoutDuration(max(1, deadline_ms - now_ms))
            elif deadline_ms > now_ms:
                state.setTimeoutTimestamp(deadline_ms)
            else:
                # event time has already passed the deadline
                alerts.append((start_seq, start_ts + delay_s))
                fired = True
        state.update((last, is_open, start_seq, start_ts, fired))
        yield _alert_rows(sid, alerts, message)

    return fn


def _alert_rows(sid, alerts, message):
    return pd.DataFrame({"id": [sid] * len(alerts), "alert_ts_s": [a[1] for a in alerts], "message": f"{sid}{message}"})


def follow_up_timers(delay_ms: int):
    """Per-key state function: every event registers a follow-up at ts + delay_ms.

    Pending deadlines are a set in the key's state (equal deadlines fire once);
    the key times out at its earliest deadline, and every deadline the
    event-time watermark has reached fires, as (key, fire_ts_ms).
    """

    def fn(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pending = set(state.get[0]) if state.exists else set()
        if not state.hasTimedOut:
            for pdf in batches:
                pending.update(int(t) + delay_ms for t in pdf["ts_ms"])
        wm = state.getCurrentWatermarkMs()
        due = sorted(d for d in pending if d <= wm)
        pending.difference_update(due)
        if pending:
            state.update((sorted(pending),))
            # Spark times a key out once the watermark passes the timestamp
            state.setTimeoutTimestamp(min(pending) - 1)
        else:
            state.remove()
        yield pd.DataFrame({"key": [key[0]] * len(due), "fire_ts_ms": due})

    return fn


def clock_follow_ups(delay_ms: int):
    """Per-group state function: note each row's arrival by the machine clock, and follow it up ``delay_ms`` later.

    State holds the rows not followed up yet. Output: (kind, seq, arrival_ms,
    clock_ms), ``kind`` being ``event`` on arrival and ``timer`` on the follow-up.
    """

    def rows(kind: str, pending: pd.DataFrame, now: int) -> pd.DataFrame:
        return pending.assign(kind=kind, clock_ms=now)[["kind", "seq", "arrival_ms", "clock_ms"]]

    def fn(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentProcessingTimeMs()
        seqs, arrivals = state.get if state.exists else ([], [])
        pending = pd.DataFrame({"seq": pd.Series(seqs, dtype=object), "arrival_ms": pd.Series(arrivals, dtype="int64")})
        if not state.hasTimedOut:
            for pdf in batches:
                new = pdf[["seq"]].assign(arrival_ms=now)
                yield rows("event", new, now)
                pending = pd.concat([pending, new], ignore_index=True)
        due = pending["arrival_ms"] + delay_ms <= now
        yield rows("timer", pending[due], now)
        pending = pending[~due]
        if len(pending):
            state.update((pending["seq"].tolist(), pending["arrival_ms"].tolist()))
            state.setTimeoutDuration(max(1, int(pending["arrival_ms"].min()) + delay_ms - now))
        else:
            state.remove()

    return fn


def consecutive_failures(run: int, fail: str):
    """Per-user state function: emit every ``run`` consecutive events whose type is exactly ``fail``.

    State keeps the user's last ``run - 1`` events (ts, seq, is_fail). Each
    batch's rows are taken in (ts, seq) order. Rows behind the stream's
    watermark are dropped, whether or not the user was seen before, and so are
    rows before the user's last event.
    """

    def fn(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last = [tuple(e) for e in state.get[0]] if state.exists else []
        out = []
        late = state.getCurrentWatermarkMs()
        pdf = in_order(batches, ["ts_ms", "seq"])
        for ts, seq, et in zip(pdf["ts_ms"], pdf["seq"], pdf["event_type"]):
            ev = (int(ts), int(seq), et == fail)
            if ev[0] <= late or last and (ev[0], ev[1]) < (last[-1][0], last[-1][1]):
                continue
            window = last + [ev]
            if len(window) == run and all(e[2] for e in window):
                out.append((window[0][1],) + tuple(e[0] for e in window))
            last = window[-(run - 1):] if run > 1 else []
        state.update(([[e[0], e[1], int(e[2])] for e in last],))
        cols = {"user_id": [key[0]] * len(out), "first_seq": [o[0] for o in out]}
        for i in range(run):
            cols[f"step{i + 1}_ts"] = [o[i + 1] for o in out]
        yield pd.DataFrame(cols)

    return fn


cloudpickle.register_pickle_by_value(sys.modules[__name__])
