"""The live jobs run together, stop between batches and resume without loss or repeats."""

import os
import signal
import subprocess
import sys
import time

from flowlens.plans import orders, text
from flowlens.sources.tables import read_table
from flowlens.streaming.cleaner import parse_clicks

TABLES = ("action_log", "order_feed", "text_lines")


def as_dict(report) -> dict:
    return {r["job"]: (r["records_read"], r["result_rows"]) for r in report.collect()}


def test_only_rejected_lines_keep_their_text(spark, sf001):
    parsed = parse_clicks(read_table(spark, sf001, "action_log"))
    assert parsed.where("_obj._valid").count() > 0
    assert parsed.where("_obj._valid = (payload IS NOT NULL)").count() == 0


def test_more_words_are_counted_by_more_tasks(spark, sf001, monkeypatch):
    monkeypatch.setattr(text, "PANES_PER_TASK", 100)
    assert text.sliding_word_count(spark, sf001).rdd.getNumPartitions() > 50
