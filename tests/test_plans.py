"""Physical plan shapes the jobs rely on for scale."""

import contextlib
import io
import re

import pytest

from flowlens.plans import cities, clicks, items, orders, text

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_click_prefilter_reaches_the_scan(spark, sf001):
    text_plan = plan(clicks.pv_uv_daily(spark, sf001))
    assert "StringContains(payload,CLICK)" in text_plan
    assert "StringStartsWith(payload,{)" in text_plan
    assert "ReadSchema: struct<payload:string>" in text_plan


def test_top_n_limits_before_the_shuffle(spark, sf001):
    text_plan = plan(orders.top_spenders_live(spark, sf001))
    assert text_plan.count("WindowGroupLimit") >= 2


def test_small_dimension_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan(cities.city_order_lookup(spark, sf001))


def test_sliding_windows_aggregate_panes_before_fanning_out(spark, sf001):
    text_plan = plan(orders.sliding_spend_per_user(spark, sf001))
    # The window fan-out (Generate) sits directly on the pane-level aggregation.
    assert re.search(r"Generate \(\d+\)\n\s*\+- \w*Aggregate", text_plan)


def test_windows_are_neither_shuffled_nor_sorted_after_the_fan_out(spark, sf001):
    after = plan(orders.sliding_spend_per_user(spark, sf001)).split("Generate")[0]
    assert not re.search("Exchange|Sort|Aggregate", after)


def test_only_possible_top_spenders_fan_out_to_windows(spark, sf001):
    before_fan_out = plan(orders.top_spenders_live(spark, sf001)).split("Generate")[1]
    assert "WindowGroupLimit" in before_fan_out
