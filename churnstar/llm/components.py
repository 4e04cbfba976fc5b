"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnstar.session import reliable_checkpoint


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")))
                 .first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): the smallest node reachable over links between ``a`` and ``b``.

    Nodes that no link joins to another one are absent; nulls and self-links are
    ignored.  Each step points every neighbour at the smallest node near it, so
    distances shrink by about half and chains of any length end in logarithmic
    steps.  Minima combine before the shuffle, and a node with very many links
    is split by adaptive joins.  Each step's links are checkpointed.
    """
    links = reliable_checkpoint(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low"))).distinct())
    state = _state(links)
    while state[0]:
        # Larger neighbours of each node move to its smallest neighbour.
        both = links.select(F.explode(F.array(
            F.struct(F.col("high").alias("node"), F.col("low").alias("other")),
            F.struct(F.col("low").alias("node"), F.col("high").alias("other")))).alias("l")).select("l.*")
        least = both.groupBy("node").agg(F.min("other").alias("m")).select(
            "node", F.least("node", "m").alias("m"))
        large = (both.where("other > node").join(least, "node")
                 .select(F.col("other").alias("high"), F.col("m").alias("low")).distinct())
        # Smaller neighbours of each node, and the node itself, move to the smallest one.
        least = large.groupBy("high").agg(F.min("low").alias("m"))
        small = (large.join(least, "high")
                 .select(F.explode(F.array(F.struct(F.col("high"), F.col("m").alias("low")),
                                           F.struct(F.col("low").alias("high"), F.col("m").alias("low"))))
                         .alias("l")).select("l.*").where("high != low").distinct())
        links = reliable_checkpoint(small)
        before, state = state, _state(links)
        if state == before:
            break
    # Every link now leads from a node to the smallest of its component.
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select("low", "low").distinct())
