"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(node, component)`` for every node of ``links`` (columns ``a`` and ``b``).

    ``component`` is the smallest node that links reach.  Each round hangs the
    larger neighbours of a node on its smallest one and then shortens every
    path by a step, so the rounds grow with the logarithm of the longest path.
    Self links and NULL nodes are ignored; no links give no rows.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(), "links"
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.groupBy("node").agg(F.min("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        before = state
        parents = stored(edges.groupBy("node").agg(F.min("low").alias("parent")), "parents")
        siblings = edges.join(parents, "node").where("low <> parent").select(F.col("low").alias("node"), F.col("parent").alias("low"))
        grand = parents.select(F.col("node").alias("low"), F.col("parent").alias("grand"))
        up = parents.select("node", F.col("parent").alias("low")).unionByName(siblings)
        edges = stored(
            up.join(grand, "low", "left").select("node", F.coalesce("grand", "low").alias("low")).where("node <> low").distinct(),
            "links",
        )
