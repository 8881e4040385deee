"""Connected components of large graphs with few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionbars.llm.text import saved


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of the edges (a, b); a component is named by its smallest id.

    In each round every node joins the neighbour with the most neighbours, if that
    has more than itself (a random order decides between equals), and joined
    nodes become one.  So a star is done in one round, and at least half of the
    nodes go in any.  A node's neighbours are only ever aggregated, never
    gathered, so one that is linked to very many others does no harm.
    """
    joined: list[DataFrame] = []
    while True:
        both = edges.filter("a <> b").select("a", "b").union(edges.filter("a <> b").select("b", "a")).distinct()
        both = saved(both, "component-edges")
        if both.isEmpty():
            break
        degree = both.groupBy("a").agg((-F.count("*")).alias("rank"))
        order = lambda c, rank: F.struct(F.col(rank).alias("rank"), F.xxhash64(c, F.lit(len(joined))).alias("h"), F.col(c).alias("id"))
        ranked = both.join(degree.select(F.col("a").alias("b"), F.col("rank").alias("rank_b")), "b")
        nearest = ranked.groupBy("a").agg(F.min(order("b", "rank_b")).alias("n"), (-F.count("*")).alias("rank_a"))
        into = saved(nearest.select(F.col("a").alias("id"), F.least(order("a", "rank_a"), "n")["id"].alias("into")), "component-round")
        joined.append(into)
        edges = both.filter("a < b")
        for end in ("a", "b"):
            edges = edges.join(into.withColumnRenamed("id", end), end).drop(end).withColumnRenamed("into", f"_{end}")
        edges = edges.select(F.col("_a").alias("a"), F.col("_b").alias("b"))
    if not joined:
        return both.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = joined[0]
    for into in joined[1:]:
        found = found.join(into.select(F.col("id").alias("into"), F.col("into").alias("_next")), "into", "left").select("id", F.coalesce("_next", "into").alias("into"))
    found = saved(found, "component-roots")
    return found.join(found.groupBy("into").agg(F.min("id").alias("component")), "into").select("id", "component")
