"""Small hand-built cases with known answers, including boundary and malformed rows.

All rows here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowlens.operators.cleaning import clean_clicks
from flowlens.operators.enrich import current_dimension, lookup
from flowlens.operators.sequence import prefix_agg
from flowlens.plans import events, items, orders, text

UTC = dt.timezone.utc
BASE_MS = 1597905234000


def ts(seconds: float) -> dt.datetime:
    return dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=seconds)


@pytest.fixture
def tables(spark, tmp_path):
    """Write named tables to a fresh data folder and return the folder."""

    def write(**named):
        for name, (rows, schema) in named.items():
            spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


KV = "seq long, key int, tag int, value int, event_ts timestamp"


def test_word_count_lower_cases(spark, tables):
    lines = ["Alpha Beta Gamma", "Alpha Alpha Alpha", "Beta Beta Beta", "Gamma Gamma Gamma"]
    d = tables(text_lines=([(i, ts(i), line) for i, line in enumerate(lines)], "line_no long, received_at timestamp, line string"))
    got = {r["word"]: r["count"] for r in text.word_count(spark, d).collect()}
    assert got == {"alpha": 4, "beta": 4, "gamma": 4}


def test_word_count_sql_keeps_case_and_java_split_edges(spark, tables):
    lines = ["hello alpha hello Beta", "", "  ,, ", ",lead", "trail,,"]
    d = tables(text_lines=([(i, ts(i), line) for i, line in enumerate(lines)], "line_no long, received_at timestamp, line string"))
    got = {r["word"]: r["frequency"] for r in text.word_count_sql(spark, d).collect()}
    assert got == {"hello": 2, "alpha": 1, "Beta": 1, "": 2, "lead": 1, "trail": 1}


def test_day_boundary_at_utc_plus_8(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 15, 59, 59, 999000, tzinfo=UTC),), (dt.datetime(2024, 1, 1, 16, 0, tzinfo=UTC),)],
        "t timestamp",
    )
    from flowlens.functions.time import local_day_from_ts

    assert [r[0] for r in df.select(local_day_from_ts(F.col("t"))).collect()] == ["2024-01-01", "2024-01-02"]


# Dirty click lines made up for the test.
DIRTY_CLICKS = [
    ('{"user_id":"1","action":"CLICK","timestamp":1000}', "kept", "kept"),
    ('{"user_id":2,"action":"CLICK","timestamp":"2000"}', "kept", "kept"),
    ('{"action":"CLICK","timestamp":3000}', "kept", "dropped"),
    ('{"user_id":"CLICKER","action":"OTHER","timestamp":4000}', "kept", "dropped"),
    ('{"user_id":"3","action":"PURCHASE","timestamp":5000}', "dropped", "dropped"),
    ('{"note":"CLICK"}', "dropped", "dropped"),
    ("CLICK", "dropped", "dropped"),
    ("{CLICK}", "reject", "reject"),
    (None, "dropped", "dropped"),
    ('{"user_id":"9","action":"CLICK","timestamp":1}\r', "dropped", "dropped"),
]


@pytest.mark.parametrize("strict", [False, True])
def test_clean_clicks_dirty_lines(spark, strict):
    raw = spark.createDataFrame(
        [(0, i, line) for i, (line, _, _) in enumerate(DIRTY_CLICKS)], "kafka_partition int, kafka_offset long, payload string"
    )
    out = clean_clicks(raw, strict=strict)
    kept = {r["kafka_offset"] for r in out.rows.collect()}
    rejected = {r["kafka_offset"] for r in out.rejects.collect()}
    col = 2 if strict else 1
    assert kept == {i for i, row in enumerate(DIRTY_CLICKS) if row[col] == "kept"}
    assert rejected == {i for i, row in enumerate(DIRTY_CLICKS) if row[col] == "reject"}
    first = out.rows.where("kafka_offset = 1").first()
    assert (first["user_id"], first["ts_ms"], first["clean_json"]) == (
        "2", 2000, '{"action":"CLICK","timestamp":2000,"user_id":"2"}'
    )


LOG = "log_offset long, user_id long, status string, ts_ms long"
PAY = "log_offset long, user_id long, action string, ts_ms long"
TXN = "log_offset long, account string, amount double, ts_ms long"


def at(n: float) -> int:
    return BASE_MS + int(1000 * n)


def test_login_failures(spark, tables):
    rows = [(1, "fail", 0), (1, "success", 1), (2, "fail", 2), (2, "fail", 3), (2, "fail", 4), (3, "fail", 5), (3, "success", 6)]
    rows += [(4, "fail", 10), (4, "fail", 14.999), (5, "fail", 20), (5, "fail", 25), (6, "fail", 30), (6, None, 30.5), (6, "fail", 31)]
    d = tables(login_events=([(i, u, s, at(t)) for i, (u, s, t) in enumerate(rows)], LOG))
    got = sorted((r["user_id"], r["first_ts_ms"], r["second_ts_ms"]) for r in events.login_fail_alerts(spark, d).collect())
    assert got == [(2, at(2), at(3)), (2, at(3), at(4)), (4, at(10), at(14.999))]


def test_login_late_rows_are_ignored(spark, tables):
    rows = [(0, 1, "fail", at(100)), (1, 1, "fail", at(94)), (2, 1, "fail", at(101))]
    d = tables(login_events=(rows, LOG))
    got = [(r["first_ts_ms"], r["second_ts_ms"]) for r in events.login_fail_alerts(spark, d).collect()]
    assert got == [(at(100), at(101))]


def test_payment_status(spark, tables):
    rows = [(1, "create", 0), (1, "pay", 1), (2, "create", 2), (2, "pay", 3), (3, "create", 5)]
    rows += [(4, "create", 10), (4, "cancel", 11), (4, "pay", 12)]
    rows += [(5, "create", 20), (5, "create", 21), (5, "pay", 22)]
    rows += [(6, "create", 30), (6, "pay", 630)]
    d = tables(pay_events=([(i, u, a, at(t)) for i, (u, a, t) in enumerate(rows)], PAY))
    got = sorted((r["user_id"], r["create_ts_ms"], r["status"]) for r in events.pay_order_status(spark, d).collect())
    assert got == [
        (1, at(0), "matched"), (2, at(2), "matched"), (3, at(5), "timeout"), (4, at(10), "broken"),
        (5, at(20), "broken"), (5, at(21), "matched"), (6, at(30), "timeout"),
    ]
    outputs = sorted((r["output"], r["user_id"], r["action"]) for r in events.unpaid_order_timeouts(spark, d).collect())
    assert outputs == [("matched", 1, "pay"), ("matched", 2, "pay"), ("matched", 5, "pay"), ("timeout", 3, "create"), ("timeout", 6, "create")]


def test_transaction_bursts(spark, tables):
    rows = [("100XX", a, t) for a, t in [(0, 0), (100, 1), (200, 2), (300, 3), (400, 4), (500, 5)]]
    rows += [("101XX", 0, 6), ("101XX", 100, 7)]
    rows += [("102XX", a, t) for a, t in [(1, 10), (1, 11), (0, 12), (1, 13), (1, 14), (1, 15), (1, 16)]]
    d = tables(txn_events=([(i, a, float(m), at(t)) for i, (a, m, t) in enumerate(rows)], TXN))
    matches = events.txn_burst_matches(spark, d).collect()
    assert sorted((r["id"], r["start_ts_ms"], r["end_ts_ms"]) for r in matches if r["id"] == "100XX") == [("100XX", at(1), at(5))]
    assert len([r for r in matches if r["id"] == "102XX"]) == 3
    alerts = events.txn_burst_alerts(spark, d).collect()
    assert sum(r["match_count"] for r in alerts) == len(matches)


def test_bitmap_distinct_edge_ids(spark, tables):
    ids = [0, 1, -1, 1, 32768, 32769, -32768, 2**63 - 1, None]
    payloads = [f'{{"userId":{"null" if u is None else u},"itemId":7,"price":1.0,"timeStamp":1}}' for u in ids]
    rows = [(0, i, p, ts(i)) for i, p in enumerate(payloads)]
    d = tables(order_feed=(rows, "kafka_partition int, kafka_offset long, payload string, broker_ts timestamp"))
    row = orders.distinct_buyers_exact(spark, d).first()
    assert (row["buyers"], row["orders"]) == (7, 9)


def test_item_name_join_pairs(spark, tables):
    rows = [(i, n, v, ts(i)) for i, (n, v) in enumerate([("HAT", 2), ("HAT", 4), ("HAT", 1), ("TIE", 6), ("SHOE", 3), (None, 5), (None, 8), ("HAT", -3)])]
    d = tables(item_feed=(rows, "seq long, name string, id int, emitted_at timestamp"))
    got = sorted((r["aid"], r["bid"]) for r in items.item_name_join(spark, d).collect())
    assert got == [(2, -3), (2, 1), (4, -3), (4, 1)]


def test_top_orders_keeps_equal_prices(spark, tables):
    payloads = [f'{{"userId":1,"itemId":{i},"price":{p},"timeStamp":1}}' for i, p in enumerate([5, 9, 9, 1])]
    rows = [(0, i, p, ts(0)) for i, p in enumerate(payloads)]
    d = tables(order_feed=(rows, "kafka_partition int, kafka_offset long, payload string, broker_ts timestamp"))
    top = orders.top_orders_per_window(spark, d, n=2).where("window_start = timestamp'2024-01-01 00:00:00'").collect()
    assert sorted((r["rank"], r["price"], r["kafka_offset"]) for r in top) == [(1, 9.0, 1), (2, 9.0, 2)]


def test_lookup_keeps_every_row(spark):
    rows = spark.createDataFrame([(1, "a"), (9, "b"), (None, "c")], "city_id int, user_name string")
    dim = spark.createDataFrame(
        [(1, "old", ts(0)), (1, "new", ts(1))], "city_id int, city_name string, updated_at timestamp"
    )
    got = sorted((r["user_name"], r["city_name"]) for r in lookup(rows, current_dimension(dim, "city_id", "city_name", "updated_at"), "city_id").collect())
    assert got == [("a", "new"), ("b", None), ("c", None)]


def test_prefix_sum_split_equals_sequential(spark):
    data = [(k, t, v) for k in (1, 2) for t, v in enumerate([3, None, 5, -2, 7, 1, 1, 0, 4, 9] * 3)]
    df = spark.createDataFrame(data, "k int, t long, v int")
    got = prefix_agg(df, ["k"], ["t"], {"s": ("sum", F.col("v")), "m": ("max", F.col("v")), "f": ("first", F.col("v"))}, run_rows=4)
    expected = {}
    for k in (1, 2):
        total, best = None, None
        for t, v in [(t, v) for kk, t, v in data if kk == k]:
            if v is not None:
                total = v if total is None else total + v
                best = v if best is None else max(best, v)
            expected[(k, t)] = (total, best, 3)
    assert {(r["k"], r["t"]): (r["s"], r["m"], r["f"]) for r in got.collect()} == expected


def test_salted_counts_equal_plain_counts(spark):
    from flowlens.operators.aggregates import salted_counts

    rows = [("hot", i) for i in range(500)] + [("cold", i) for i in range(3)] + [("hot", 1)]
    df = spark.createDataFrame(rows, "k string, offset long")
    got = {r["k"]: r["records"] for r in salted_counts(df, "k", ["offset"], buckets=7).collect()}
    assert got == {"hot": 501, "cold": 3}


class DictStore:
    """An in-memory point-lookup client made up for the test."""

    DATA = {1: "new", 2: "two"}

    def multi_get(self, keys):
        return [{"city_id": k, "city_name": self.DATA[k]} for k in keys if k in self.DATA]


def test_keyed_lookup_with_point_store(spark):
    from flowlens.operators.enrich import KeyedLookup

    rows = spark.createDataFrame([(1, "a"), (9, "b"), (None, "c"), (2, "d"), (1, "e")], "city_id int, user_name string")
    lookup = KeyedLookup(("city_id int, city_name string", DictStore), "city_id")
    got = sorted((r["user_name"], r["city_name"]) for r in lookup.enrich(rows).collect())
    assert got == [("a", "new"), ("b", None), ("c", None), ("d", "two"), ("e", "new")]
    again = sorted((r["user_name"], r["city_name"]) for r in lookup.enrich(rows).collect())
    assert again == got


def test_hot_key_with_one_timestamp_is_still_cut(spark):
    from flowlens.operators.sequence import split_runs

    rows = [(7, 100, i, 1) for i in range(50)] + [(8, 5, i, 2) for i in range(3)]
    df = spark.createDataFrame(rows, "k int, t long, seq long, v int")
    runs = split_runs(df, ["k"], ["t", "seq"], run_rows=10)
    sizes = [r["n"] for r in runs.df.where("k = 7").groupBy("_run").count().withColumnRenamed("count", "n").collect()]
    assert len(sizes) >= 5 and max(sizes) <= 20
    got = prefix_agg(df, ["k"], ["t", "seq"], {"s": ("sum", F.col("v"))}, run_rows=10)
    assert sorted(r["s"] for r in got.where("k = 7").collect()) == list(range(1, 51))


def test_snapshot_reload_rules(spark):
    from flowlens.operators.enrich import SnapshotLookup

    versions = [
        [(1, "one"), (2, "two")],
        None,  # this reload fails
        [(1, "uno")],  # city 2 was deleted
    ]
    calls = []

    def load():
        calls.append(1)
        rows = versions[len(calls) - 1]
        if rows is None:
            raise OSError("dimension store unavailable (made up for the test)")
        return spark.createDataFrame(rows, "city_id int, city_name string")

    orders = spark.createDataFrame([(1, "a"), (2, "b")], "city_id int, user_name string")
    snapshot = SnapshotLookup(load, "city_id", refresh_s=0.0)
    assert len(calls) == 1
    first = sorted((r["user_name"], r["city_name"]) for r in snapshot.enrich(orders).collect())
    assert first == [("a", "one"), ("b", "two")]
    assert len(calls) == 2
    third = sorted((r["user_name"], r["city_name"]) for r in snapshot.enrich(orders).collect())
    assert len(calls) == 3
    assert third == [("a", "uno"), ("b", None)]


def test_keyed_lookup_cache_is_bounded(spark):
    from flowlens.operators.enrich import KeyedLookup

    dim = spark.createDataFrame([(i, f"c{i}") for i in range(1, 6)], "city_id int, city_name string")
    rows = spark.createDataFrame([(i, f"u{i}") for i in range(1, 6)] + [(7, "u7")], "city_id int, user_name string")
    lookup = KeyedLookup(lambda: dim, "city_id", cache_size=2, ttl_s=60.0)
    for _ in range(2):
        got = sorted((r["user_name"], r["city_name"]) for r in lookup.enrich(rows).collect())
        assert got == [(f"u{i}", f"c{i}") for i in range(1, 6)] + [("u7", None)]
        assert len(lookup.cache) <= 2


def cached_data(spark) -> int:
    return spark.sparkContext._jsc.getPersistentRDDs().size()


def test_keyed_lookup_stays_steady_over_many_batches(spark):
    from flowlens.operators.enrich import KeyedLookup

    dim = spark.createDataFrame([(i, f"c{i}") for i in range(100)], "city_id int, city_name string")
    asked = []

    def store():
        asked.append(1)
        return dim

    before, lookup = cached_data(spark), KeyedLookup(store, "city_id", cache_size=5)
    for i in range(30):
        found = lookup.enrich(spark.createDataFrame([(i // 2,), (None,), (1000,)], "city_id int"))
        assert {(r["city_id"], r["city_name"]) for r in found.collect()} == {(i // 2, f"c{i // 2}"), (None, None), (1000, None)}
        assert len(lookup.cache) <= 5
    assert len(found._jdf.queryExecution().toString()) < 20_000
    assert cached_data(spark) == before


def test_snapshot_stays_in_memory_after_a_reload_from_files(spark, tmp_path):
    from flowlens.operators.enrich import SnapshotLookup

    path, before = str(tmp_path / "cities"), cached_data(spark)
    orders = spark.createDataFrame([(1,)], "city_id int")
    spark.createDataFrame([(1, "one")], "city_id int, city_name string").write.parquet(path)
    snapshot = SnapshotLookup(lambda: spark.read.parquet(path), "city_id", refresh_s=0.0)
    for name in ("two", "three"):
        spark.createDataFrame([(1, name)], "city_id int, city_name string").write.mode("overwrite").parquet(path)
        found = snapshot.enrich(orders)
        assert found.first()["city_name"] == name
        assert "InMemoryTableScan" in found._jdf.queryExecution().toString()
        assert cached_data(spark) == before + 1
    snapshot.close()
    assert cached_data(spark) == before


def test_routes_are_delivered_in_one_write(spark, tmp_path):
    from flowlens.operators.routing import route_all, split_outputs, write_routes

    df = spark.createDataFrame([(1, 4), (2, 7), (3, None), (4, 600)], "seq long, value int")
    tagged = route_all(df, {"even": F.col("value") % 2 == 0, "large": F.col("value") >= 500})
    out = str(tmp_path / "routes")
    write_routes(tagged, out)
    back = spark.read.parquet(out)
    assert sorted((r["route"], r["seq"]) for r in back.collect()) == [("even", 1), ("even", 4), ("large", 4)]
    outputs = split_outputs(tagged, ["even", "large"])
    assert sorted(r["seq"] for r in outputs["even"].collect()) == [1, 4]
    assert outputs["large"].columns == ["seq", "value"]
