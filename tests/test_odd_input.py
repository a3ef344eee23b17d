"""Input that parsers must turn away or survive; all rows are made up for these tests."""

import pytest
from pyspark.sql import functions as F

from flowlens.functions.time import local_day_from_ms
from flowlens.operators.cleaning import is_object, parse_object
from flowlens.operators.enrich import side_file_listing
from flowlens.plans import orders, ticks
from flowlens.plans.ticks import parse_ticks
from flowlens.sources.tables import read_table


def test_only_whole_json_objects_pass(spark):
    good = ['{"a":1}', '{"a":"}{"}', '{"a":{"b":1}}', ' {"a":1}\r', '{"a":"it\'s"}']
    bad = ['{"a":1}{"x":1}', '{"a":1} junk }', '{"a":1}}', "{'a':1}", '{"a":1}] junk }', '{"a":1},{"b":2}', None]
    rows = spark.createDataFrame([(x,) for x in good + bad], "payload string")
    kept = parse_object(rows, "payload", ["a"]).where(is_object("payload"))
    assert sorted(r["payload"] for r in kept.collect()) == sorted(good)


def test_times_beyond_any_date_do_not_stop_a_job(spark):
    rows = spark.createDataFrame([(1_700_000_000_000_000_000,), (2**63 - 1,), (-5,)], "ms long")
    assert [r[0] for r in rows.select(local_day_from_ms(F.col("ms"))).collect()] == [None, None, "1970-01-01"]
    tick = parse_ticks(spark.createDataFrame([("dev,1700000000000000000",)], "line string")).first()
    assert tick["valid"] and tick["ms"] == 1_700_000_000_000_000_000 and tick["event_ts"] is None


def test_side_file_keeps_blank_lines(spark, tmp_path):
    (tmp_path / "side.txt").write_text("a\n\nb\n")
    assert side_file_listing(spark, str(tmp_path / "side.txt")) == "[a, , b]"


ORDER = '{"userId": 1, "itemId": 2, "citeName": "x", "price": %s, "timeStamp": %s}'


@pytest.mark.parametrize("job", [orders.top_spenders_live, orders.sliding_spend_per_user, orders.chained_window_totals])
def test_orders_that_fit_no_window_or_amount_change_nothing(spark, sf001, tmp_path, job):
    feed = read_table(spark, sf001, "order_feed").limit(300)
    feed.write.parquet(f"{tmp_path}/plain/order_feed.parquet")
    added = [ORDER % ("1e17", "1762128020576"), ORDER % ('"NaN"', "5")]
    if job is not orders.top_spenders_live:  # its windows are those of arrival times
        added += [ORDER % (5, time) for time in (1_700_000_000_000_000_000, -(2**63), 2**63 - 1)]
    extra = feed.limit(1).select("kafka_partition", "kafka_offset", "broker_ts", F.explode(F.array(*map(F.lit, added))).alias("payload"))
    feed.unionByName(extra).write.parquet(f"{tmp_path}/more/order_feed.parquet")
    plain, more = (sorted(job(spark, f"{tmp_path}/{name}").collect()) for name in ("plain", "more"))
    assert plain == more and plain
    rejects = orders.order_price_rejects(spark, f"{tmp_path}/more")
    assert rejects.count() == 2


def test_a_tick_beyond_all_timestamps_has_a_window_without_a_start(spark, tmp_path):
    lines = ["dev,7000", "dev,1700000000000000000", "dev,-9000000000000000000", "dev,9223372036854775807"]
    rows = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    rows.write.parquet(f"{tmp_path}/tick_lines.parquet")
    found = {r["min_line_no"]: r for r in ticks.tick_min_per_window(spark, str(tmp_path)).collect()}
    assert set(found) == {0, 1, 3} and found[0]["window_start"] is not None and found[1]["window_start"] is None
    assert [r["line_no"] for r in ticks.late_tick_rows(spark, str(tmp_path)).collect()] == [2]
