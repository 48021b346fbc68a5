"""Connected components of a link table, by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwise.sources.store import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is linked to, for every end of ``links`` (``a``, ``b``).

    Each round, nodes take the smallest label among their neighbours and then
    the label of the node that their label names, which halves long chains.
    """
    ends = links.select("a", "b").union(links.select("b", "a")).distinct()
    ends = materialize(ends)
    labels = ends.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component"))
    labels, changed = materialize(labels), True
    while changed:
        heard = (
            ends.join(labels, ends["b"] == labels["node"])
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("heard"))
        )
        nearer = labels.join(heard, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "heard").alias("via")
        )
        further = nearer.select(F.col("node").alias("via"), F.col("via").alias("end"))
        moved = materialize(nearer.join(further, "via").select("node", "old", F.least("via", "end").alias("component")))
        changed = not moved.where("old != component").isEmpty()
        labels = moved.select("node", "component")
    return labels
