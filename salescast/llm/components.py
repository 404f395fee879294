"""Connected components of a graph whose links lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.storage import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: (node, component), with its smallest node as name.

    ``links`` has columns ``a`` and ``b``. Each round gives a node the smallest name among its
    neighbours and then follows that name to the name it has itself, so the rounds grow with the
    logarithm of the longest chain. Neighbours are reduced by partial aggregation, so a node with
    very many of them is no burden on one task. Every round ends in a checkpoint.
    """
    both = reliable_checkpoint(
        links.where("a != b").select("a", "b").union(links.where("a != b").select("b", "a"))
        .distinct())
    names = reliable_checkpoint(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
        .select("node", F.least("node", "b").alias("name")))
    while True:
        near = (both.join(names, both["b"] == names["node"])
                .groupBy("a").agg(F.min("name").alias("near")))
        closer = names.join(near, names["node"] == near["a"]).select(
            "node", "name", F.least("name", "near").alias("closer"))
        leaders = closer.select(
            F.col("node").alias("leader"), F.col("closer").alias("leader_name"))
        moved = reliable_checkpoint(
            closer.join(leaders, F.col("closer") == F.col("leader"))
            .select("node", F.col("leader_name").alias("name"),
                    (F.col("leader_name") != F.col("name")).alias("changed")))
        names = moved.select("node", "name")
        if moved.where("changed").isEmpty():
            return names.withColumnRenamed("name", "component")
