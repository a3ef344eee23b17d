"""The command-line runner finds jobs by name and writes their results."""

import pytest

from flowlens.__main__ import find_job, main
from flowlens.plans import clicks


def test_find_job_by_name():
    assert find_job("pv_uv_daily") is clicks.pv_uv_daily
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_writes_result(spark, sf001, tmp_path):
    out = str(tmp_path / "daily")
    main(["pv_uv_daily", sf001, out, "--format", "json"])
    assert spark.read.json(out).count() == clicks.pv_uv_daily(spark, sf001).count()
