"""Ordered per-key folds on streams: buffer until the event-time watermark, then release in order.

Running totals, occurrence counts with expiry, count windows and periodic flushes all
need a key's rows in event-time order, which a stream does not deliver.  Each key keeps
the rows it has not yet released; once the watermark passes a row no earlier row can
still arrive (Spark drops those as late before they reach the function), so released
rows are in final ``(time, tiebreak)`` order and feed a small per-key *fold*.

State per key: the unreleased rows (those inside the watermark delay) and the fold's
memory.  A fold may also ask to be woken at an event time (an expiry or a timer); the
key's state is dropped when the fold says it has nothing left to remember.

Needs a state store that supports the Python stateful API (e.g. the RocksDB provider).
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

STATE_SCHEMA = "buffer array<string>, memory string"


class Fold:
    """One key's ordered computation.  ``t`` in rows is event time in microseconds."""

    output_schema = ""

    def start(self) -> dict:
        return {}

    def step(self, memory: dict, row: dict) -> list[tuple]:
        raise NotImplementedError

    def flush(self, memory: dict, watermark_us: int) -> list[tuple]:
        return []

    def wake_at(self, memory: dict) -> int | None:
        return None

    def finished(self, memory: dict, watermark_us: int) -> bool:
        return False


def _clean(value):
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "tolist"):
        return value.tolist()
    if hasattr(value, "item"):
        return value.item()
    return value


def _processor(fold: Fold, columns: list[str]):
    names = [c.split(" ")[0] for c in fold.output_schema.split(", ")]

    def run(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            stored, memory_text = state.get
            buffer = [json.loads(x) for x in stored or []]
            memory = json.loads(memory_text)
        else:
            buffer, memory = [], fold.start()
        if not state.hasTimedOut:
            for pdf in batches:
                for rec in pdf[columns].to_dict("records"):
                    buffer.append({k: _clean(v) for k, v in rec.items()})
        watermark_us = state.getCurrentWatermarkMs() * 1000
        buffer.sort(key=lambda r: (r["t"], r["tiebreak"]))
        ready = [r for r in buffer if r["t"] <= watermark_us]
        waiting = [r for r in buffer if r["t"] > watermark_us]
        out: list[tuple] = []
        for row in ready:
            out.extend(fold.step(memory, row))
        out.extend(fold.flush(memory, watermark_us))
        if waiting or not fold.finished(memory, watermark_us):
            state.update(([json.dumps(r) for r in waiting], json.dumps(memory)))
            wakes = [waiting[0]["t"] // 1000 + 1] if waiting else []
            wake = fold.wake_at(memory)
            if wake is not None and wake // 1000 + 1 > state.getCurrentWatermarkMs():
                wakes.append(wake // 1000 + 1)
            if wakes:
                state.setTimeoutTimestamp(min(wakes))
        else:
            state.remove()
        yield pd.DataFrame(out, columns=names)

    return run


def ordered_fold(
    df: DataFrame, key: str, time: str, tiebreak: str, fold: Fold, delay: str = "5 seconds"
) -> DataFrame:
    """Apply ``fold`` to each key's rows in ``(time, tiebreak)`` order on a stream.

    ``time`` is a timestamp column with a watermark of ``delay``; rows handed to the fold
    carry ``t`` (event time in microseconds), ``tiebreak`` and every other input column.
    """
    others = [c for c in df.columns if c not in (time,)]
    prepared = df.withColumn("t", F.unix_micros(F.col(time))).withColumn("tiebreak", F.col(tiebreak))
    columns = ["t", "tiebreak"] + [c for c in others if c not in ("t", "tiebreak")]
    return (
        prepared.withWatermark(time, delay)
        .groupBy(key)
        .applyInPandasWithState(
            _processor(fold, columns), fold.output_schema, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
        )
    )


class RunningSum(Fold):
    """Each key's running total of ``value`` on every row (nulls add nothing)."""

    output_schema = "seq long, key int, tag int, value int, running_sum long"

    def start(self):
        return {"sum": None}

    def step(self, memory, row):
        if row["value"] is not None:
            memory["sum"] = (memory["sum"] or 0) + int(row["value"])
        return [(row["seq"], row["key"], row["tag"], row["value"], memory["sum"])]


class Occurrences(Fold):
    """Occurrence number per key, restarting after ``ttl_us`` without a row; state expires then."""

    output_schema = "seq long, key int, t long, n long"

    def __init__(self, ttl_us: int):
        self.ttl_us = ttl_us

    def start(self):
        return {"last": None, "n": 0}

    def step(self, memory, row):
        if memory["last"] is None or row["t"] - memory["last"] >= self.ttl_us:
            memory["n"] = 0
        memory["n"] += 1
        memory["last"] = row["t"]
        return [(row["seq"], row["key"], row["t"], memory["n"])]

    def wake_at(self, memory):
        return None if memory["last"] is None else memory["last"] + self.ttl_us

    def finished(self, memory, watermark_us):
        return memory["last"] is None or watermark_us - memory["last"] >= self.ttl_us


class CountWindowAverage(Fold):
    """After every two rows of a key, the truncated mean of their values; a lone row
    expires ``ttl_us`` after it was written."""

    output_schema = "key int, first_seq long, second_seq long, avg long"

    def __init__(self, ttl_us: int):
        self.ttl_us = ttl_us

    def start(self):
        return {"last": None, "pending": None}

    def step(self, memory, row):
        out = []
        if memory["pending"] is not None and row["t"] - memory["last"] >= self.ttl_us:
            memory["pending"] = None
        if memory["pending"] is None:
            memory["pending"] = [row["seq"], int(row["value"])]
        else:
            total = memory["pending"][1] + int(row["value"])
            out.append((row["key"], memory["pending"][0], row["seq"], int(total / 2)))
            memory["pending"] = None
        memory["last"] = row["t"]
        return out

    def wake_at(self, memory):
        return None if memory["last"] is None else memory["last"] + self.ttl_us

    def finished(self, memory, watermark_us):
        return memory["last"] is None or watermark_us - memory["last"] >= self.ttl_us


class PeriodicFlush(Fold):
    """Totals per period of ``period_us`` starting at the key's first row, flushed by a timer."""

    output_schema = "key int, period_end_t long, total long, rows long"

    def __init__(self, period_us: int):
        self.period_us = period_us

    def start(self):
        return {"t0": None, "k": None, "key": None, "total": 0, "rows": 0}

    def _emit(self, memory):
        end = memory["t0"] + (memory["k"] + 1) * self.period_us
        out = [(memory["key"], end, memory["total"], memory["rows"])]
        memory.update(k=None, total=0, rows=0)
        return out

    def step(self, memory, row):
        if memory["t0"] is None:
            memory["t0"] = row["t"]
        k = (row["t"] - memory["t0"]) // self.period_us
        out = self._emit(memory) if memory["rows"] and k != memory["k"] else []
        memory.update(k=k, key=row["key"])
        memory["total"] += int(row["value"]) if row["value"] is not None else 0
        memory["rows"] += 1
        return out

    def flush(self, memory, watermark_us):
        if memory["rows"] and watermark_us >= memory["t0"] + (memory["k"] + 1) * self.period_us:
            return self._emit(memory)
        return []

    def wake_at(self, memory):
        if not memory["rows"]:
            return None
        return memory["t0"] + (memory["k"] + 1) * self.period_us


class BloomFirstSeen(Fold):
    """Per user, the running count of rows whose item a Bloom filter had not seen.

    Rows carry ``positions``, the item's bit positions; the state keeps only the bits
    set so far (a sparse filter), which is what the filter itself would hold.
    """

    output_schema = "kafka_partition int, kafka_offset long, user_id long, item_id long, seen_count long"

    def start(self):
        return {"bits": [], "count": 0}

    def step(self, memory, row):
        bits = set(memory["bits"])
        positions = [int(p) for p in row["positions"]]
        if any(p not in bits for p in positions):
            memory["count"] += 1
            bits.update(positions)
            memory["bits"] = sorted(bits)
        return [(row["kafka_partition"], row["kafka_offset"], row["user_id"], row["item_id"], memory["count"])]


class BurstAlerts(Fold):
    """Per account, each valid event ending runs of ``at_least`` or more valid events
    less than ``within_us`` apart, reported once with the number of runs it ends.

    Memory holds the account's valid events inside the limit (the pattern's own state);
    events outside the limit are forgotten.  Rows need ``valid`` (amount > 0).
    """

    output_schema = (
        "account string, end_ts_ms long, end_offset long, match_count long, "
        "earliest_start_ts_ms long, latest_start_ts_ms long"
    )

    def __init__(self, at_least: int, within_us: int):
        self.at_least = at_least
        self.within_us = within_us

    def start(self):
        return {"recent": []}

    def step(self, memory, row):
        if not row["valid"]:
            return []
        t = row["t"]
        recent = [e for e in memory["recent"] if t - e[0] < self.within_us]
        out = []
        count = len(recent) - (self.at_least - 2)
        if count > 0:
            out.append((row["account"], row["ts_ms"], row["log_offset"], count,
                        recent[0][1], recent[len(recent) - (self.at_least - 1)][1]))
        recent.append([t, row["ts_ms"]])
        memory["recent"] = recent
        return out

    def wake_at(self, memory):
        return memory["recent"][-1][0] + self.within_us if memory["recent"] else None

    def finished(self, memory, watermark_us):
        return not memory["recent"] or watermark_us - memory["recent"][-1][0] >= self.within_us
