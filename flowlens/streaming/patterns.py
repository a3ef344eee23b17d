"""Pattern detection on streams: per-key buffering until the event-time watermark passes.

Spark does not order the rows it hands to a stateful function, so each key keeps the
events it has seen but not yet released.  Once the watermark passes an event no earlier
event can still arrive (later ones are dropped as late before reaching the function), so
released events are in final ``(ts, offset)`` order and can be paired with the key's
previously released event.  State per key: the unreleased events (at most the events
inside the watermark delay) plus the last released event.

Needs a state store that supports the Python stateful API, e.g.
``spark.sql.streaming.stateStore.providerClass`` set to the RocksDB provider.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from flowlens.plans.events import DISORDER_MS, LOGIN_ALERT, LOGIN_WITHIN_MS, PAY_WITHIN_MS

ALERT_SCHEMA = (
    "id string, message string, user_id long, first_ts_ms long, second_ts_ms long, "
    "first_offset long, second_offset long"
)
STATE_SCHEMA = (
    "buf_ts array<long>, buf_off array<long>, buf_fail array<boolean>, "
    "last_ts long, last_off long, last_fail boolean"
)


def _pair_failures(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    user_id = int(key[0])
    if state.exists:
        buf_ts, buf_off, buf_fail, last_ts, last_off, last_fail = state.get
        buffer = list(zip(buf_ts or [], buf_off or [], buf_fail or []))
        last = (last_ts, last_off, last_fail) if last_ts is not None else None
    else:
        buffer, last = [], None
    if not state.hasTimedOut:
        for pdf in batches:
            fail = (pdf["status"] == "fail").fillna(False)
            buffer.extend(zip(pdf["ts_ms"].astype("int64"), pdf["log_offset"].astype("int64"), fail.astype(bool)))
    watermark = state.getCurrentWatermarkMs()
    buffer.sort(key=lambda e: (e[0], e[1]))
    ready = [e for e in buffer if e[0] <= watermark]
    waiting = [e for e in buffer if e[0] > watermark]
    alerts = []
    for event in ready:
        if last is not None and last[2] and event[2] and event[0] - last[0] < LOGIN_WITHIN_MS:
            alerts.append((str(user_id), LOGIN_ALERT, user_id, last[0], event[0], last[1], event[1]))
        last = event
    if waiting:
        state.update((
            [int(e[0]) for e in waiting], [int(e[1]) for e in waiting], [bool(e[2]) for e in waiting],
            None if last is None else int(last[0]), None if last is None else int(last[1]),
            None if last is None else bool(last[2]),
        ))
        state.setTimeoutTimestamp(int(waiting[0][0]) + 1)
    elif last is not None and watermark - last[0] < LOGIN_WITHIN_MS:
        state.update(([], [], [], int(last[0]), int(last[1]), bool(last[2])))
        state.setTimeoutTimestamp(int(last[0]) + LOGIN_WITHIN_MS)
    else:
        state.remove()
    columns = ["id", "message", "user_id", "first_ts_ms", "second_ts_ms", "first_offset", "second_offset"]
    yield pd.DataFrame(alerts, columns=columns)


def login_failure_stream(logins: DataFrame) -> DataFrame:
    """Two directly successive failed logins of a user less than 5 s apart, on a stream.

    Event time is ``ts_ms`` with a 5 s out-of-order bound; output is append-only.
    """
    timed = logins.where(F.col("user_id").isNotNull()).withColumn("event_ts", F.timestamp_millis("ts_ms"))
    return (
        timed.withWatermark("event_ts", f"{DISORDER_MS // 1000} seconds")
        .groupBy("user_id")
        .applyInPandasWithState(
            _pair_failures, ALERT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
        )
    )


PAY_OUTPUT_SCHEMA = "output string, user_id long, action string, ts_ms long, log_offset long"
PAY_STATE_SCHEMA = (
    "buf_ts array<long>, buf_off array<long>, buf_action array<string>, "
    "open_ts long, open_off long, open_action string"
)


def _watch_payments(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per user: a create is matched by a directly following pay inside the limit.

    Released events are judged against the open create, if any: a pay inside the limit
    matches it, any other event inside the limit breaks it, and a create whose limit
    the watermark has passed times out (no earlier event can still arrive).
    """
    user_id = int(key[0])
    if state.exists:
        buf_ts, buf_off, buf_action, open_ts, open_off, open_action = state.get
        buffer = list(zip(buf_ts or [], buf_off or [], buf_action or []))
        pending = (open_ts, open_off, open_action) if open_ts is not None else None
    else:
        buffer, pending = [], None
    if not state.hasTimedOut:
        for pdf in batches:
            actions = pdf["action"].astype(object).where(pdf["action"].notna(), None)
            buffer.extend(zip(pdf["ts_ms"].astype("int64"), pdf["log_offset"].astype("int64"), actions))
    watermark = state.getCurrentWatermarkMs()
    buffer.sort(key=lambda e: (e[0], e[1]))
    ready = [e for e in buffer if e[0] <= watermark]
    waiting = [e for e in buffer if e[0] > watermark]
    out = []
    for ts, off, action in ready:
        if pending is not None:
            if ts - pending[0] < PAY_WITHIN_MS:
                if action == "pay":
                    out.append(("matched", user_id, action, int(ts), int(off)))
            else:
                out.append(("timeout", user_id, pending[2], int(pending[0]), int(pending[1])))
        pending = (ts, off, action) if action == "create" else None
    if pending is not None and watermark >= pending[0] + PAY_WITHIN_MS:
        out.append(("timeout", user_id, pending[2], int(pending[0]), int(pending[1])))
        pending = None
    if waiting or pending is not None:
        state.update((
            [int(e[0]) for e in waiting], [int(e[1]) for e in waiting], [e[2] for e in waiting],
            None if pending is None else int(pending[0]), None if pending is None else int(pending[1]),
            None if pending is None else pending[2],
        ))
        wake = [int(waiting[0][0]) + 1] if waiting else []
        if pending is not None:
            wake.append(int(pending[0]) + PAY_WITHIN_MS)
        state.setTimeoutTimestamp(min(wake))
    else:
        state.remove()
    yield pd.DataFrame(out, columns=["output", "user_id", "action", "ts_ms", "log_offset"])


def payment_watch_stream(pays: DataFrame) -> DataFrame:
    """Matched pays (main output) and unpaid creates after 600 s (timeout output), on a stream."""
    timed = pays.where(F.col("user_id").isNotNull()).withColumn("event_ts", F.timestamp_millis("ts_ms"))
    return (
        timed.withWatermark("event_ts", f"{DISORDER_MS // 1000} seconds")
        .groupBy("user_id")
        .applyInPandasWithState(
            _watch_payments, PAY_OUTPUT_SCHEMA, PAY_STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
        )
    )
