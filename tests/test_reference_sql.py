"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from flowlens.plans import cities, clicks, items, orders, streams, text
from tests.oracle import assert_same


STREAM_EQUALS_LOOKUP = ["city_order_snapshot", "city_order_keyed_lookup"]


@pytest.mark.parametrize("name", STREAM_EQUALS_LOOKUP)
def test_stream_enrichment_equals_lookup(spark, sf001, name):
    assert_same(getattr(streams, name)(spark, sf001), sf001, cities.CITY_ORDER_LOOKUP_SQL)


def test_result_table_round_trip(spark, sf001):
    assert_same(streams.sink_table(spark, sf001), sf001, clicks.PV_UV_DAILY_SQL)


def test_result_table_from_stream(spark, sf001):
    assert_same(streams.sink_table_stream(spark, sf001).select("day", "pv", "uv"), sf001, clicks.PV_UV_DAILY_SQL)
