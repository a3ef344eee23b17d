"""Jobs across several logs against their reference SQL, also with hot users cut into many runs."""

import pytest

from flowlens.operators.sequence import RUN_ROWS_CONF
from flowlens.plans import customers, items, streams
from tests.oracle import assert_same

JOBS = ["shopping_visits", "paid_after_failed_logins", "visitor_retention"]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, request, folder, name):
    data = request.getfixturevalue(folder)
    assert_same(getattr(customers, name)(spark, data), data, getattr(customers, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", JOBS[:2])
def test_hot_users_are_split(spark, sf001, name):
    spark.conf.set(RUN_ROWS_CONF, "100")
    try:
        assert_same(getattr(customers, name)(spark, sf001), sf001, getattr(customers, name.upper() + "_SQL"))
    finally:
        spark.conf.unset(RUN_ROWS_CONF)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_items_join_within_a_day(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert assert_same(streams.item_name_join_within(spark, data), data, items.ITEM_NAME_JOIN_WITHIN_SQL)
