"""The nightly correction turns the stored live statuses into the final ones."""

import sqlite3

import pytest

from flowlens.plans import payments
from flowlens.plans.events import order_statuses
from tests.oracle import assert_same


@pytest.fixture
def connect(tmp_path):
    def open_database():
        return sqlite3.connect(str(tmp_path / "payments.db"), timeout=60)

    conn = open_database()
    for statement in payments.CREATE_TABLES:
        conn.execute(statement)
    conn.close()
    return open_database


def rows(connect, table: str) -> list[tuple]:
    conn = connect()
    try:
        return conn.execute(f"SELECT * FROM {table} ORDER BY 1").fetchall()
    finally:
        conn.close()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_corrected_statuses_are_the_final_ones(spark, connect, request, folder):
    data = request.getfixturevalue(folder)
    marked = payments.marked_payments(spark, data)
    payments.store_live_statuses(marked, connect)
    for _ in range(2):
        assert_same(payments.correct_statuses(marked, connect), data, payments.PAYMENT_CORRECTIONS_SQL)
        final = order_statuses(marked).select(*payments.STATUS_COLUMNS).orderBy("create_offset").collect()
        assert rows(connect, payments.STATUS_TABLE) == [tuple(r) for r in final]
        late = marked.where("late").select(*payments.LATE_COLUMNS).orderBy("log_offset").collect()
        assert rows(connect, payments.LATE_TABLE) == [tuple(r) for r in late]


def test_late_events_change_statuses(spark, tmp_path, connect):
    log = [
        (1, 7, "create", 1_000_000),  # paid in time, but the payment comes late
        (2, 8, "create", 1_000_000),  # paid in time and on time
        (3, 8, "pay", 1_001_000),
        (4, 9, None, 1_100_000),
        (5, 7, "pay", 1_002_000),
        (5, 7, "pay", 1_002_000),  # delivered twice
        (6, 9, "create", 1_003_000),  # late itself; the next event of its user breaks it
        (7, None, "create", 1_003_000),
    ]
    spark.createDataFrame(log, "log_offset long, user_id long, action string, ts_ms long").write.parquet(
        str(tmp_path / "pay_events.parquet")
    )
    marked = payments.marked_payments(spark, str(tmp_path))
    payments.store_live_statuses(marked, connect)
    changed = sorted(tuple(r) for r in payments.correct_statuses(marked, connect).collect())
    assert changed == [(1, 7, 1_000_000, "timeout", "matched", 1_002_000), (6, 9, 1_003_000, None, "broken", None)]
    assert [r[0] for r in rows(connect, payments.LATE_TABLE)] == [5, 6, 7]


def test_a_log_without_late_events_needs_no_correction(spark, tmp_path):
    log = [(1, 7, "create", 1_000), (2, 7, "pay", 2_000), (3, 7, "create", 3_000)]
    spark.createDataFrame(log, "log_offset long, user_id long, action string, ts_ms long").write.parquet(
        str(tmp_path / "pay_events.parquet")
    )
    assert payments.changed_statuses(payments.marked_payments(spark, str(tmp_path))).count() == 0
