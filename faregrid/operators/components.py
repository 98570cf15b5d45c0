"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.sources.tables import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, of every node in
    ``links`` (columns ``a`` and ``b``, any order, repeats allowed).

    Each round gives a node the smallest label around it and then the label of
    that label, so chains shorten quickly.  Minima are combined before they are
    shuffled, so a node with very many links is not gathered in one task.
    Rounds end when nothing changes; each one is checkpointed.
    """
    checkpoint_dir(links.sparkSession)
    both = links.where("a != b").select("a", "b")
    both = both.union(both.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("component")).checkpoint()
    while True:
        around = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("around"))
        lower = labels.join(around, labels["node"] == around["a"]).select("node", F.col("component").alias("was"), F.least("component", "around").alias("near"))
        jump = labels.select(F.col("node").alias("near"), F.col("component").alias("beyond"))
        moved = lower.join(jump, "near", "left").select("node", "was", F.least("near", "beyond").alias("component")).checkpoint()
        labels = moved.select("node", "component")
        if moved.where("was != component").isEmpty():
            return labels
