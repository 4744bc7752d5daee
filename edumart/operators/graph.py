"""Connected components of a node-key graph, by iterative min-label propagation.

Nodes link through shared keys (a tax id, a legal entity, a group).  The graph
is kept bipartite - one (node, key) edge per membership - so a key shared by a
million nodes costs a million edges, never the million-squared pairs a
node-to-node expansion would emit.  Each round sends the smallest label of every
key to its nodes and back, then lets every node take its label's label (pointer
jumping), which halves label chains each round; labels only decrease, always
name a node of the same component, and the loop stops when none changes.
Every round is checkpointed to the session's shared checkpoint folder, so
lineage stays short and a lost executor recomputes one round, not all.  The
label a big component converges to is a hot join key; AQE splits that skewed
partition (or broadcasts the one-row-per-node side when it is small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir


def connected_components(
    nodes: DataFrame,
    edges: DataFrame,
    node_col: str = "node",
    key_col: str = "key",
    max_rounds: int = 100,
) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` holds one column ``node_col`` (orderable ids); ``edges`` holds
    (``node_col``, ``key_col``) memberships.  Returns (node, component).  A node
    without edges is its own component.  Raises if ``max_rounds`` is reached
    before the labels settle.
    """
    shared_dir(edges.sparkSession)
    edges = edges.select(F.col(node_col).alias("node"), F.col(key_col).alias("key")).distinct().checkpoint()
    labels = nodes.select(F.col(node_col).alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    for _ in range(max_rounds):
        key_min = edges.join(labels, "node").groupBy("key").agg(F.min("label").alias("key_label"))
        offered = edges.join(key_min, "key").groupBy("node").agg(F.min("key_label").alias("offered"))
        proposed = (
            labels.join(offered, "node", "left")
            .select("node", "label", F.least("label", F.coalesce("offered", F.col("label"))).alias("_new"))
            .checkpoint()
        )
        # Pointer jumping: a node adopts the label of the node its label names.
        parent = proposed.select(F.col("node").alias("_new"), F.col("_new").alias("_jump"))
        nxt = (
            proposed.join(parent, "_new", "left")
            .select(
                "node",
                F.least("_new", F.coalesce("_jump", F.col("_new"))).alias("_next"),
                "label",
            )
            .select("node", F.col("_next").alias("label"), (F.col("_next") < F.col("label")).alias("_moved"))
            .checkpoint()
        )
        moved = nxt.where(F.col("_moved")).limit(1).count()
        labels = nxt.drop("_moved")
        if moved == 0:
            return labels.select(F.col("node").alias(node_col), F.col("label").alias("component"))
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")
