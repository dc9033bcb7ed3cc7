"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrecon.llm.tables import saved


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point each node's neighbours (``u -> v``) at the smallest of them.

    ``larger_only`` moves only neighbours above the node, which shortens paths;
    otherwise ``edges`` hold only neighbours below, and the node moves too.
    """
    least = edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    joined = edges.join(least, "u")
    if larger_only:
        return joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    moved = joined.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v")))


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``: the smallest id reachable.

    Alternates two rounds of regrouping edges around smallest neighbours until
    nothing changes; the number of rounds grows with the logarithm of the
    longest path.  Null ends and self-links are ignored; no links give no rows.
    """
    edges = (links.where("a is not null and b is not null and a <> b")
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    edges, before = saved(edges, "edges"), None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        spread = _to_smallest(both, larger_only=True).where("u <> v").distinct()
        edges = saved(_to_smallest(spread, larger_only=False).where("u <> v").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    labels = edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return labels.union(edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
