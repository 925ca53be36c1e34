"""Connected components by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import Workspace


def connected_components(work: Workspace, edges: DataFrame) -> DataFrame:
    """(node, root) for every node of `edges` (a, b); root is the least node
    that can be reached. Nodes are longs.

    Each round first ties every node's larger neighbours to its least
    neighbour, then its smaller neighbours. Edges only ever get shorter, so
    their number never grows beyond the input's, and a round that changes
    nothing has left one star per component. All joins are between stored
    tables, so that a node with very many neighbours is split.
    """
    links = work.store(edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                       .distinct(), "links-0")
    seen, turn = None, 0
    while True:
        turn += 1
        both = links.union(links.select("v", "u"))
        least = work.store(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), f"least-{turn}")
        large = work.store(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                           .distinct(), f"large-{turn}")
        least = work.store(large.groupBy("u").agg(F.min("v").alias("m")), f"smaller-{turn}")
        small = (large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least).distinct())
        links = work.store(small, f"links-{turn}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        links.select(F.col("v"), F.col("v")).distinct())
