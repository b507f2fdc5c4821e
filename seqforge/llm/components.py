"""Connected components of undirected links, without holding any group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqforge.session import checkpoint_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every end of a link; the component is its smallest node.

    Each round takes the smallest component among a node's neighbours, then that component's own,
    so chains shorten by half or more each time.
    """
    checkpoint_dir(links.sparkSession)
    both = (links.select(F.col(a).alias("node"), F.col(b).alias("other"))
            .union(links.select(F.col(b), F.col(a))).distinct().checkpoint())
    found = both.groupBy("node").agg(F.least("node", F.min("other")).alias("component"))
    found = found.checkpoint()
    while True:
        near = (both.join(found.select(F.col("node").alias("other"), F.col("component").alias("c")),
                          "other").groupBy("node").agg(F.min("c").alias("near")))
        hooked = found.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        root = found.select(F.col("node").alias("component"), F.col("component").alias("root"))
        new = (hooked.join(root, "component").select(
            "node", "old", F.least("component", "root").alias("component")).checkpoint())
        found = new.select("node", "component")
        if not new.where("component < old").limit(1).count():
            return found
