"""Connected components of an undirected graph by iterative min-label propagation.

Each round sends every node's label to its neighbours and keeps the least
label seen, then lets every node take its label's own label (pointer
jumping), so chains shorten by half each round; the component label
converges to the least node id in it. The
minimum is a partial aggregate, so a node with many edges (a hot key) is
reduced map-side. Lineage is cut after every round with a reliable
checkpoint in the session's shared checkpoint folder, so a lost executor
recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corrflow.session import checkpoint_root


def connected_components(edges: DataFrame, nodes: DataFrame | None = None, max_rounds: int = 100) -> DataFrame:
    """``node, component``: the least node id reachable from each node.

    ``edges`` has columns ``src`` and ``dst`` (undirected); ``nodes`` (column
    ``node``) may add isolated nodes.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    both = (edges.select("src", "dst")
                 .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
                 .filter(F.col("src") != F.col("dst"))
                 .distinct()
                 .checkpoint())
    # Every node starts with the least id among itself and its neighbours.
    first = both.select(F.col("src").alias("node"), F.least("src", "dst").alias("component"))
    if nodes is not None:
        first = first.unionByName(nodes.select("node", F.col("node").alias("component")))
    labels = first.groupBy("node").agg(F.min("component").alias("component")).checkpoint()
    for _ in range(max_rounds):
        known = labels.select("node", "component", F.col("component").alias("_old"))
        sent = (both.join(labels, both["src"] == labels["node"])
                    .select(F.col("dst").alias("node"), "component", F.lit(None).cast(labels.schema["component"].dataType).alias("_old")))
        spread = known.unionByName(sent).groupBy("node").agg(F.min("component").alias("component"), F.max("_old").alias("_old"))
        # Pointer jumping: also take the label of one's label, which halves chain lengths each round.
        parent = spread.select(F.col("node").alias("_p"), F.col("component").alias("_pc"))
        updated = (spread.join(parent, spread["component"] == parent["_p"], "left")
                         .select("node", F.least("component", F.coalesce("_pc", "component")).alias("component"), "_old")
                         .checkpoint())
        labels = updated.select("node", "component")
        if updated.filter(F.col("component") != F.col("_old")).isEmpty():
            return labels
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
