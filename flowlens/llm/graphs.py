"""Connected components of links, computed with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns node and label.

    ``links`` has columns a and b.  Every round takes the smallest label among neighbours and
    then the label of that label, so long chains shrink by more than one step a round.
    """
    rows = 2 * links.count()
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), rows)
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("label")), rows)
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        closer = labels.join(near, labels["node"] == near["a"]).select("node", "label", F.least("label", "near").alias("next"))
        jump = labels.select(F.col("node").alias("at"), F.col("label").alias("beyond"))
        least = F.least("next", "beyond")
        moved = stored(
            closer.join(jump, closer["next"] == jump["at"]).select(
                "node", least.alias("label"), (least < F.col("label")).alias("moved")
            ),
            rows,
        )
        labels = moved.select("node", "label")
        if not moved.where("moved").limit(1).count():
            return labels
