"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulytics.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """The component of every node of the undirected ``links`` (columns a, b).

    Returns node and component (its smallest node).  Each round takes the
    smallest label among a node and its neighbours, then the label of that
    label, so long chains shrink geometrically; rounds are written to the
    shared folder and stop when no label changes.  Nodes without links are
    not listed."""
    both = staged(links.where("a is not null and b is not null and a != b")
                  .select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x"))
                  .select("x.*").distinct())
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("component").alias("before"), F.least("component", "near").alias("label"))
        jump = lower.select(F.col("node").alias("label"), F.col("label").alias("next"))
        after = staged(lower.join(jump, "label", "left").select(
            "node", "before", F.least("label", "next").alias("component")))
        if after.where("component != before").isEmpty():
            return labels
        labels = after.select("node", "component")
