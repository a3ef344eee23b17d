"""The balanced ordered scans agree with a plain sequential model on random inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowlens.operators.sequence import prefix_agg, segment_rows, with_neighbors

ROWS = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 40), st.one_of(st.none(), st.integers(-5, 5))),
    min_size=1,
    max_size=40,
)


def model(rows, gap):
    """Sequential reference: per key in (t, seq) order."""
    out = {}
    by_key = {}
    for seq, (k, t, v) in enumerate(rows):
        by_key.setdefault(k, []).append((t, seq, v))
    for k, events in by_key.items():
        events.sort()
        total, best, seg, pos, last = None, None, 0, 0, None
        for i, (t, seq, v) in enumerate(events):
            if v is not None:
                total = v if total is None else total + v
                best = v if best is None else max(best, v)
            if last is None or t - last >= gap:
                seg, pos = seg + 1, 0
            pos += 1
            last = t
            nxt = events[i + 1][1] if i + 1 < len(events) else None
            prev = events[i - 1][1] if i > 0 else None
            out[seq] = (total, best, seg, pos, nxt, prev)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, run_rows=st.sampled_from([1, 3, 1000]), gap=st.integers(1, 10))
def test_scans_match_sequential_model(spark, rows, run_rows, gap):
    df = spark.createDataFrame([(seq, k, t, v) for seq, (k, t, v) in enumerate(rows)], "seq long, k int, t long, v int")
    order = ["t", "seq"]
    sums = prefix_agg(df, ["k"], order, {"total": ("sum", F.col("v")), "best": ("max", F.col("v"))}, run_rows=run_rows)
    segs = segment_rows(df, ["k"], order, F.col("t"), gap, run_rows=run_rows)
    near = with_neighbors(df, ["k"], order, {"nxt": ("seq", 1), "prev": ("seq", -1)}, run_rows=run_rows)
    got = {}
    for r in sums.collect():
        got[r["seq"]] = [r["total"], r["best"]]
    for r in segs.collect():
        got[r["seq"]] += [r["segment"], r["pos"]]
    for r in near.collect():
        got[r["seq"]] += [r["nxt"], r["prev"]]
    assert {s: tuple(v) for s, v in got.items()} == model(rows, gap)
