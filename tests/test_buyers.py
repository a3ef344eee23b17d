"""First-time buyers by a saved filter, against exact counts."""

import datetime as dt

from pyspark.sql import functions as F

from flowlens.operators.bloom import add_values, mark_known, new_layer
from flowlens.plans import buyers
from flowlens.sources.tables import read_table
from tests.oracle import duck_rows


def test_layers_keep_the_chance_of_wrong_answers_low(spark):
    # Made-up values in four parts; each part but the first overfills the layers before it.
    layers, saved = [], spark.createDataFrame([], "bucket bigint, bitmap binary")
    parts = [spark.range(a, b).withColumnRenamed("id", "v") for a, b in ((0, 500), (500, 2000), (2000, 6000), (6000, 9000))]
    for part in parts:
        layers.append(new_layer(layers, part.count(), capacity=500, false_positives=0.03))
        saved = add_values(saved, part, ["v"], layers[-1])
    asked = spark.range(0, 39_000).withColumnRenamed("id", "v")
    found = mark_known(asked, ["v"], saved, layers).groupBy(F.col("v") < 9000).agg(F.count(F.when(F.col("known"), 1))).collect()
    known = dict(map(tuple, found))
    assert known[True] == 9000 and known[False] < 0.03 * 30_000


def test_days_in_turn_equal_one_run_and_read_no_old_orders(spark, sf001, tmp_path):
    exact = {(day, item): (n, new) for day, item, n, new in duck_rows(sf001, buyers.EXACT_FIRST_TIME_BUYERS_SQL)}
    whole = {(r["day"], r["item_id"]): (r["buyers"], r["new_buyers"]) for r in buyers.first_time_buyers(spark, sf001).collect()}
    assert whole.keys() == exact.keys()
    assert all(whole[k][0] == exact[k][0] and whole[k][1] <= exact[k][1] for k in exact)
    short = sum(exact[k][1] - whole[k][1] for k in exact)
    assert short <= max(20, 0.06 * sum(new for _, new in exact.values()))

    middle = sorted({day for day, _ in exact})[len({day for day, _ in exact}) // 2]
    state = f"{tmp_path}/state"
    buyers.continue_first_time_buyers(spark, sf001, state, last_day=middle)
    # From here on the orders of the finished days are gone.
    next_day = dt.datetime.fromisoformat(f"{middle}T00:00:00+08:00") + dt.timedelta(days=1)
    read_table(spark, sf001, "order_feed").where(F.col("broker_ts") >= next_day).write.parquet(f"{tmp_path}/rest/order_feed.parquet")
    again = buyers.continue_first_time_buyers(spark, f"{tmp_path}/rest", state)
    assert {(r["day"], r["item_id"]): (r["buyers"], r["new_buyers"]) for r in again.collect()} == whole
