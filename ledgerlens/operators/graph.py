"""Connected components over shared attributes, by min-label propagation.

Nodes are linked when they share a key (a project id, a normalised name, ...). The
graph is kept bipartite (node -> key memberships), so a key shared by a third of all
nodes adds one membership per node instead of all pairs between them. Each round
spreads the smallest label through keys and back to nodes with two aggregations,
then jumps pointers (a node takes the label of its label), which halves label
chains so long components settle in a logarithmic number of rounds. The labels are
stored in the shared checkpoint folder every round: that cuts lineage, and Spark knows
their size, so that joins of a small graph need no shuffle. The loop stops when no label
changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import Scratch


def connected_components(
    nodes: DataFrame, memberships: DataFrame, max_rounds: int = 100
) -> DataFrame:
    """``nodes(node)`` and ``memberships(node, key)`` -> ``(node, component)`` where
    ``component`` is the smallest node of the node's connected component."""
    with Scratch(nodes.sparkSession, "components") as scratch:
        members = scratch.store(memberships.where(F.col("key").isNotNull()).select("node", "key").distinct())
        labels = scratch.store(nodes.select("node").distinct().withColumn("label", F.col("node")))
        for _ in range(max_rounds):
            key_labels = members.join(labels, "node").groupBy("key").agg(F.min("label").alias("label"))
            offered = members.join(key_labels, "key").select("node", "label", F.lit(None).cast(labels.schema["label"].dataType).alias("old"))
            spread = labels.select("node", "label", F.col("label").alias("old")).union(offered).groupBy("node")
            spread = scratch.store(spread.agg(F.min("label").alias("label"), F.max("old").alias("old")).where("old is not null"))
            jumps = spread.select(F.col("node").alias("label"), F.col("label").alias("jump"))
            updated = scratch.store(
                spread.join(jumps, "label", "left").select("node", F.least("label", "jump").alias("label"), "old")
            )
            labels = updated.select("node", "label")
            if updated.where("label < old").isEmpty():
                break
        else:
            raise RuntimeError(f"labels still changing after {max_rounds} rounds")
        return scratch.store(labels.withColumnRenamed("label", "component"), keep=True)
