"""Events of one log that fall into an interval before each event of another log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.operators.sequence import prefix_agg

EARLIEST = -(2**63)


def events_before(events: DataFrame, key: str, event_ts: Column, probes: DataFrame, probe_id: str, probe_ts: Column, within_ms: int) -> DataFrame:
    """Probe rows that have events of their key in the ``within_ms`` up to them, with ``events`` and ``last_event_ts``.

    Times are epoch milliseconds.  An event at the probe's own time counts, one exactly
    ``within_ms`` earlier does not.  No event is paired with a probe: both logs are put in one
    order, and the events in the interval are the running count at the probe less the running
    count at the interval's begin.  ``probe_id`` (a whole number) tells the probes of a key apart.
    """
    marks = events.select(key, event_ts.alias("_t"), F.lit(0).alias("_kind"))
    begin = F.coalesce(F.try_subtract(probe_ts, F.lit(within_ms)), F.lit(EARLIEST))
    at_probe = probes.select("*", probe_ts.alias("_t"), F.lit(1).alias("_kind"))
    at_begin = probes.select("*", begin.alias("_t"), F.lit(2).alias("_kind"))
    merged = marks.unionByName(at_probe, allowMissingColumns=True).unionByName(at_begin)
    is_event = F.col("_kind") == 0
    scanned = prefix_agg(
        merged,
        [key],
        ["_t", "_kind", probe_id],
        {"_before": ("count", F.when(is_event, 1)), "_last": ("max", F.when(is_event, F.col("_t")))},
    )
    at_end = F.col("_kind") == 1
    counted = scanned.where(~is_event).groupBy(*probes.columns).agg(
        F.sum(F.when(at_end, F.col("_before")).otherwise(-F.col("_before"))).cast("long").alias("events"),
        F.max(F.when(at_end, F.col("_last"))).alias("last_event_ts"),
    )
    return counted.where("events > 0")
