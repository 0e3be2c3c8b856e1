"""Connected components of records linked through shared identifiers.

Records are linked through a membership table of (node, group) pairs, e.g. a
customer id and one of its normalised emails. Linking every pair of nodes of a
group would produce quadratically many edges for a large group; instead the
bipartite node-group graph is used directly and labels are propagated by
minimum: each group takes the smallest label of its nodes, each node the
smallest label of its groups, until nothing changes. Every step is a join and
a partial/final ``min`` aggregate, so a group with a very large share of the
nodes costs one partial minimum per task.

Each round's labels are checkpointed to the shared checkpoint folder, which
cuts the growing lineage and lets a lost executor's work be recovered from the
last round instead of from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(membership: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """(node, component) where component is the smallest node of each connected group.

    ``membership`` has columns ``node`` and ``group``; ``nodes`` (column
    ``node``) adds nodes without any group, which form components of one.
    Rounds repeat until no label changes. With pointer jumping the number of
    rounds grows with the logarithm of the longest chain of links, not with
    the data size.
    """
    m = membership.select("node", "group").where(F.col("group").isNotNull()).distinct().checkpoint()
    all_nodes = m.select("node")
    if nodes is not None:
        all_nodes = all_nodes.unionByName(nodes.select("node"))
    labels = all_nodes.distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        group_min = m.join(labels, "node").groupBy("group").agg(F.min("label").alias("group_label"))
        node_min = m.join(group_min, "group").groupBy("node").agg(F.min("group_label").alias("candidate"))
        stepped = (labels.join(node_min, "node", "left")
                   .select("node", F.least(F.col("label"), F.coalesce(F.col("candidate"), F.col("label")))
                           .alias("label"), F.col("label").alias("_before"))
                   .checkpoint())
        # Pointer jumping: a node's label is itself a node of the same component, whose own
        # label may already be smaller; taking it halves long chains every round.
        parents = stepped.select(F.col("node").alias("label"), F.col("label").alias("_parent"))
        jumped = (stepped.join(parents, "label", "left")
                  .select("node", F.least(F.col("label"), F.coalesce(F.col("_parent"), F.col("label"))).alias("label"),
                          "_before")
                  .checkpoint())
        moved = jumped.where(F.col("label") < F.col("_before")).count()
        labels = jumped.drop("_before")
        if moved == 0:
            return labels.withColumnRenamed("label", "component")
