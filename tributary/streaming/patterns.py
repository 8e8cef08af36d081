"""Event patterns on streams whose events arrive out of order.

Events of a key wait in its state until the watermark has passed them, so that no earlier one can still arrive; then
they are handed on in order of time. A rule sees them one after the other, as if the stream had been sorted, and keeps
what it needs to remember in the same state. Rows behind the watermark are dropped.

A rule is a function (memory, events, watermark) -> (memory, rows, wake). ``memory`` is None at first and must be
made of lists, numbers and texts. ``events`` are lists whose first two items are time and delivery number. ``wake`` is
an event time at which the rule wants to be called even without new events, or None.

This module is pickled by value, so executors need pandas but not this package installed.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tributary.functions.timefn import event_time

Rule = Callable[[object, list[list], int], tuple[object, list[tuple], int | None]]


def in_time_order(rule: Rule, columns: list[str], once: bool):
    """The state function that holds events back and feeds them to ``rule``; ``once`` skips copies of one delivery."""

    def fn(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        waiting, memory = (json.loads(x) for x in state.get) if state.exists else ([], None)
        passed = state.getCurrentWatermarkMs()
        if not state.hasTimedOut:
            for pdf in batches:
                new = [list(e.values()) for e in json.loads(f"[{','.join(pdf['event'])}]")]
                waiting += [e for e in new if e[0] > passed]
        waiting.sort(key=lambda e: e[:2])
        if once:
            waiting = [e for i, e in enumerate(waiting) if not i or e[:2] != waiting[i - 1][:2]]
        due = sum(e[0] <= passed for e in waiting)
        memory, rows, wake = rule(memory, waiting[:due], passed)
        waiting = waiting[due:]
        if waiting or memory is not None:
            state.update((json.dumps(waiting), json.dumps(memory)))
            times = [t for t in (waiting[0][0] if waiting else None, wake) if t is not None]
            if times:
                # A key times out once the watermark is above this.
                state.setTimeoutTimestamp(max(passed, min(times) - 1))
        elif state.exists:
            state.remove()
        yield pd.DataFrame([(key[0], *row) for row in rows], columns=columns)

    return fn


def match_in_order(
    events: DataFrame, key: str, fields: list[str], rule: Rule, output: str, tolerance_ms: int = 0, once: bool = False
) -> DataFrame:
    """Apply ``rule`` to each key's events of a stream, in order of (``ts_ms``, ``seq``).

    The rule's events are [ts_ms, seq, *fields]. ``output`` are the columns of its rows, the key first.
    ``tolerance_ms`` is how far an event may lie behind the latest one before it.
    """
    names = [c.split()[0] for c in output.split(", ")]
    # As text, so that nulls and large numbers pass through pandas unchanged.
    packed = F.to_json(F.struct("ts_ms", "seq", *fields), {"ignoreNullFields": "false"})
    timed = events.where(F.col("ts_ms").isNotNull()).select(F.col(key).alias("key"), packed.alias("event"), event_time("ts_ms").alias("event_time"))
    return (
        timed.withWatermark("event_time", f"{tolerance_ms + 1} milliseconds")
        .groupBy("key")
        .applyInPandasWithState(
            in_time_order(rule, names, once),
            outputStructType=output,
            stateStructType="waiting string, memory string",
            outputMode="append",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )
    )


def consecutive(run: int, value: str) -> Rule:
    """Every ``run`` events in a row whose type is ``value``: (first seq, time of each)."""

    def rule(memory, events, watermark):
        last, rows = memory or [], []
        for ts, seq, kind in events:
            last = [*last[-(run - 1) :], [ts, seq]] if kind == value else []
            if len(last) == run:
                rows.append((last[0][1], *(e[0] for e in last)))
        return last or None, rows, None

    return rule


def repeated_last_step(run: int, value: str, repeats: int, within_ms: int) -> Rule:
    """Runs of ``run`` events in a row of type ``value``, whose last step occurs ``repeats`` times or more.

    Other events may come between the repeats. One row for each further repeat: (time of each step, repeats so far,
    time of the last). A match spans ``within_ms`` at most, and is forgotten once it cannot grow any more.
    """

    def rule(memory, events, watermark):
        last, open_ = memory or [[], []]
        rows = []
        for ts, _, kind in events:
            open_ = [m for m in open_ if ts - m[0][0] <= within_ms]
            if kind != value:
                last = []
                continue
            last = [*last[-(run - 1) :], ts]
            for match in open_:
                match[1] += 1
            if len(last) == run and ts - last[0] <= within_ms:
                open_.append([last, 1])
            rows += [(*steps, n, ts) for steps, n in open_ if n >= repeats]
        open_ = [m for m in open_ if m[0][0] + within_ms > watermark]
        if not open_ and (not last or last[-1] + within_ms <= watermark):
            # What follows is too late to end a match with these events.
            return None, rows, None
        return [last, open_], rows, max([*last[-1:], *(m[0][0] for m in open_)]) + within_ms

    return rule


def unanswered_timers(start: str, answers: list[str], delay_ms: int) -> Rule:
    """Timers that a later event cancels: (time of the event, time of its timer) for those that come due.

    An event of type ``start`` sets a timer; the next event among ``answers`` cancels it, up to its very time.
    """

    def rule(memory, events, watermark):
        since, rows = memory, []
        for ts, _, kind in events:
            if since is not None and ts > since + delay_ms:
                rows.append((since, since + delay_ms))
                since = None
            if kind in answers:
                since = None
            if kind == start:
                since = ts
        if since is not None and since + delay_ms <= watermark:
            rows.append((since, since + delay_ms))
            since = None
        return since, rows, None if since is None else since + delay_ms

    return rule


def attacks(run: int, fail: str, success: str, within_ms: int) -> Rule:
    """Bursts of failures, each at most ``within_ms`` after the one before, that hold ``run`` failures in a row.

    One row for each burst, once no event that is still accepted can belong to it: (first and last time, failures,
    addresses in order, time of the first success at most ``within_ms`` after the last failure).
    """

    def row(burst):
        return burst["first"], burst["last"], burst["fails"], sorted(burst["ips"]), burst["success"]

    def rule(memory, events, watermark):
        burst, rows = memory, []

        def close():
            if burst and burst["attack"]:
                rows.append(row(burst))

        for ts, _, kind, ip in events:
            near = burst is not None and ts - burst["last"] <= within_ms
            if kind == fail:
                if not near:
                    close()
                    burst = {"first": ts, "fails": 0, "ips": [], "in_row": 0, "attack": False}
                in_row = burst["in_row"] + 1
                burst |= {"last": ts, "fails": burst["fails"] + 1, "in_row": in_row, "success": None}
                burst["attack"] = burst["attack"] or in_row >= run
                if ip is not None and ip not in burst["ips"]:
                    burst["ips"].append(ip)
            elif near:
                burst["in_row"] = 0
                if kind == success and burst["success"] is None:
                    burst["success"] = ts
        if burst and burst["last"] + within_ms <= watermark:
            close()
            burst = None
        return burst, rows, burst and burst["last"] + within_ms

    return rule


cloudpickle.register_pickle_by_value(sys.modules[__name__])
