"""Sliding windows made from panes hold what each window holds when it is added up by itself."""

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from flowlens.operators import windows
from flowlens.operators.windows import ms_pane_start_us
from flowlens.plans import orders
from tests.oracle import assert_same

SCHEMA = "user_id long, ts_ms long, kafka_partition int, kafka_offset long, item_id long, city string, price double"
# Made-up orders: two at one time, one delivered twice, panes 580 s, 600 s and 620 s apart, missing values, times before 1970.
ORDERS = [
    (1, 5_000, 0, 1, 10, "a", 1.25), (1, 5_000, 0, 0, None, None, 2.0), (1, 5_000, 0, 0, None, None, 2.0),
    (1, 585_000, 0, 2, 11, "b", 4.0), (1, 1_185_000, 0, 3, 12, "c", -8.0), (1, 1_805_000, 0, 4, 13, None, 0.0),
    (2, -1, 1, 0, 14, "d", 16.0), (2, 0, 1, 1, 15, "e", 32.0), (None, 7_000, 1, 2, 16, "f", 64.0), (None, 30_000, 1, 3, 17, "g", 0.5),
]


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_every_window_has_its_orders(spark, monkeypatch, block):
    monkeypatch.setattr(windows, "BLOCK_STARTS", block)
    held = defaultdict(list)
    for row in ORDERS:
        for k in range(30):
            held[row[0], row[1] // 20_000 * 20 - 20 * k].append(row)
    expected = {
        key: (sum(Decimal(str(r[6])) for r in rows), len(rows), min(rows, key=lambda r: r[1:4])[4:6]) for key, rows in held.items()
    }
    found = orders.user_window_spend(spark.createDataFrame(ORDERS, SCHEMA), ms_pane_start_us(F.col("ts_ms"), orders.SLIDE_US))
    rows = found.withColumn("start", F.unix_seconds("window_start")).collect()
    assert len(rows) == len(expected)
    assert {(r.user_id, r.start): (r.spend, r.orders, (r._first.item_id, r._first.city)) for r in rows} == expected
    assert all((r.window_end - r.window_start).total_seconds() == 600 for r in rows)


def test_windows_of_many_blocks_match_reference(spark, sf001, monkeypatch):
    monkeypatch.setattr(windows, "BLOCK_STARTS", 7)
    assert_same(orders.sliding_spend_per_user(spark, sf001), sf001, orders.SLIDING_SPEND_PER_USER_SQL)
    assert_same(orders.top_spenders_live(spark, sf001), sf001, orders.TOP_SPENDERS_LIVE_SQL)


def test_boards_of_many_equal_spenders(spark):
    # Made-up sums in several parts: 40 users, equal spends, some missing; one user spends again in a later pane.
    slide, rows = orders.SLIDE_US, [(u, 0, Decimal(u // 4)) for u in range(40)] * 2 + [(99, 0, None), (3, 5 * orders.SLIDE_US, Decimal(50))]
    boards = orders.spender_boards(spark.createDataFrame(rows, "user_id long, pane long, spend decimal(18,2)"), 3).collect()
    found = defaultdict(list)
    for r in sorted(boards, key=lambda r: r["rank"]):
        found[round(r.window_start.timestamp() * 1_000_000) // slide].append((r.user_id, r.spend))
    assert set(found) == set(range(-29, 6))
    for start, board in found.items():
        spend = defaultdict(Decimal)
        for user, pane, amount in rows:
            if start * slide <= pane < start * slide + orders.WINDOW_US and amount is not None:
                spend[user] += amount
        assert board == sorted(spend.items(), key=lambda x: (-x[1], x[0]))[:3]
