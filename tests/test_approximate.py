"""Approximate and probabilistic jobs stay within their stated bounds of the exact answer."""

from pyspark.sql import functions as F

from flowlens.plans import clicks, orders
from tests.oracle import duck_rows


def within(estimate: float, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.03 * exact)


def test_daily_uv_estimate(spark, sf001):
    exact = {day: (pv, uv) for day, pv, uv in duck_rows(sf001, clicks.PV_UV_DAILY_SQL)}
    got = clicks.daily_uv_approx(spark, sf001).collect()
    assert {r["day"] for r in got} == set(exact)
    for r in got:
        assert r["pv"] == exact[r["day"]][0]
        assert r["uv_est"] == int(r["uv_est"]) >= 0
        assert within(r["uv_est"], exact[r["day"]][1])


def test_distinct_buyers_estimate(spark, sf001):
    exact = {item: buyers for item, buyers, _ in duck_rows(sf001, orders.DISTINCT_BUYERS_EXACT_SQL)}
    got = orders.distinct_buyers_approx(spark, sf001).collect()
    assert {r["item_id"] for r in got} == set(exact)
    assert all(within(r["buyers_est"], exact[r["item_id"]]) for r in got)


def test_bloom_count_bounds(spark, sf001):
    got = orders.first_seen_items_bloom(spark, sf001)
    reference = duck_rows(sf001, orders.EXACT_FIRST_SEEN_SQL)
    exact = {}
    for p, o, _, _, c in reference:
        exact[(p, o)] = max(c, exact.get((p, o), c))
    rows = got.collect()
    assert len(rows) == len(reference)
    assert all(r["seen_count"] <= exact[(r["kafka_partition"], r["kafka_offset"])] for r in rows)
    final = got.groupBy("user_id").agg(F.max("seen_count").alias("seen"))
    distinct = orders.order_records(spark, sf001).where("user_id IS NOT NULL AND item_id IS NOT NULL")
    distinct = distinct.groupBy("user_id").agg(F.count_distinct("item_id").alias("items"))
    assert final.join(distinct, "user_id").where(F.col("seen") < 0.99 * F.col("items")).count() == 0


def test_bloom_shape_for_ten_million_at_three_percent():
    bits, hashes = orders.bloom_shape(10_000_000, 0.03)
    assert 72_000_000 < bits < 74_000_000 and hashes == 5
