"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b), ``root`` being the least node reachable.

    Each round takes the least label among neighbours and then that label's
    own label, so the rounds grow with the logarithm of a chain's length.
    Labels are checkpointed each round.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).filter("a <> b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("root")).checkpoint()
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("_near"))
        lower = labels.join(near, "node").select("node", F.col("root").alias("_old"), F.least("root", "_near").alias("_new"))
        jump = labels.select(F.col("node").alias("_new"), F.col("root").alias("_far"))
        new = lower.join(jump, "_new").select("node", "_old", F.least("_new", "_far").alias("root")).checkpoint()
        labels = new.select("node", "root")
        if new.filter("root <> _old").isEmpty():
            return labels
