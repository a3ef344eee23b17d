"""Ordered jobs give the same rows when hot keys are split into many runs."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from flowlens.operators.sequence import RUN_ROWS_CONF, split_runs
from flowlens.plans import  orders
from tests.oracle import assert_same


@pytest.fixture
def tiny_runs(spark):
    spark.conf.set(RUN_ROWS_CONF, "40")
    yield
    spark.conf.unset(RUN_ROWS_CONF)


def test_bloom_split_runs_match_exact(spark, sf001, tiny_runs):
    assert_same(orders.first_seen_items_bloom(spark, sf001), sf001, orders.EXACT_FIRST_SEEN_SQL)


def test_no_run_is_larger_than_twice_the_limit(spark):
    # Made-up hot key: outliers at both ends, one time shared by many rows, and rows without a time.
    times = [-(2**63), 2**63 - 1, *range(3000), *[1500] * 3000, *[None] * 1000]
    rows = spark.createDataFrame([(1, t, i) for i, t in enumerate(times)] + [(2, 5, 0), (None, None, 0)], "k int, t long, seq long")
    runs = split_runs(rows, ["k"], ["t", "seq"], run_rows=100)
    found = runs.df.groupBy("k", "_run").agg(F.count(F.lit(1)).alias("n"), F.min("t").alias("low"), F.max("t").alias("high")).collect()
    assert runs.split and max(r["n"] for r in found) <= 200 and sum(r["n"] for r in found) == len(times) + 2
    ranges = [(r["low"], r["high"]) for r in sorted(found, key=lambda r: r["_run"]) if r["k"] == 1]
    known = [r for r in ranges if r[0] is not None]
    assert ranges[: len(known)] == known and all(a[1] <= b[0] for a, b in zip(known, known[1:], strict=False))
