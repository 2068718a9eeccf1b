"""Connected components of entities linked through shared keys.

Nodes are linked when they share a key (for example two participant ids carried by rows with
the same specimen id). Links are never expanded into node pairs: the graph stays bipartite,
node to key, so a key shared by many nodes costs one edge per node.

Each node carries a label, the smallest node it is known to be linked to. In every round a node
takes the smallest label among the nodes it shares a key with, hands that label on to the node its
old label pointed to, and then adopts its label's label. The second step joins whole groups at a
time, so the number of rounds grows with the logarithm of the longest chain, whatever the order
of its ids. Rounds go on until no label changes. Each round's labels are checkpointed to the
session's checkpoint folder, so lineage and plan size stay constant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortframe.session import shared_folder


def connected_components(edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """``node``, ``component`` (the smallest node of its component) for every linked node.

    ``edges`` holds (node, key) pairs; nodes must be comparable (ids). Keys carried by a
    single node link nothing and are dropped first.
    """
    shared_folder(edges.sparkSession)
    e = edges.select(F.col(node).alias("n"), F.col(key).alias("k")).where(
        F.col("n").isNotNull() & F.col("k").isNotNull()
    ).distinct().checkpoint()
    shared = e.groupBy("k").agg(F.min("n").alias("kmin"), F.max("n").alias("kmax")).where(F.col("kmin") < F.col("kmax"))
    e = e.join(shared.select("k", "kmin"), "k").checkpoint()
    # Initial label: the smallest node sharing any key with the node.
    labels = e.groupBy("n").agg(F.min("kmin").alias("label")).checkpoint()
    e = e.select("n", "k")
    while True:
        key_min = e.join(labels, "n").groupBy("k").agg(F.min("label").alias("kl"))
        near = e.join(key_min, "k").groupBy("n").agg(F.min("kl").alias("near"))
        found = labels.join(near, "n")
        lowered = found.select("n", F.col("near").alias("label")).unionByName(
            found.select(F.col("label").alias("n"), F.col("near").alias("label"))
        ).groupBy("n").agg(F.min("label").alias("label")).checkpoint()
        jumped = lowered.join(
            lowered.select(F.col("n").alias("label"), F.col("label").alias("next")), "label"
        ).select("n", F.least("label", "next").alias("label")).checkpoint()
        changed = not jumped.join(labels.withColumnRenamed("label", "old"), "n").where("label != old").isEmpty()
        labels = jumped
        if not changed:
            return labels.select(F.col("n").alias(node), F.col("label").alias("component"))
