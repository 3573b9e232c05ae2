"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.llm.texts import stored


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id that it reaches) of each node of the edges (a, b).

    In each round every node points to the neighbour, or itself, whose hash is smallest; the
    pointers are followed twice, and edges between what they reach remain for the next round.
    The hash gives each round the same chance to shrink chains, however ids are ordered."""
    links, steps = stored(edges.select("a", "b").where("a <> b").distinct(), "links"), []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        near = both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b").alias("rank"), "b")).alias("low"))
        own = F.struct(F.xxhash64("a").alias("rank"), F.col("a").alias("b"))
        to = stored(near.select("a", F.least("low", own)["b"].alias("to")), "pointers")
        for _ in range(2):
            to = to.alias("x").join(to.alias("y"), F.col("x.to") == F.col("y.a")).select("x.a", "y.to")
        to = stored(to, "pointers")
        steps.append(to)
        links = stored(links.join(to.select("a", F.col("to").alias("u")), "a")
                       .join(to.select(F.col("a").alias("b"), F.col("to").alias("v")), "b")
                       .where("u <> v").select(F.least("u", "v").alias("a"), F.greatest("u", "v").alias("b")).distinct(),
                       "links")
    if not steps:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = steps[0].select(F.col("a").alias("id"), F.col("to").alias("root"))
    for to in steps[1:]:
        found = (found.join(to.select(F.col("a").alias("root"), "to"), "root", "left")
                 .select("id", F.coalesce("to", "root").alias("root")))
    smallest = found.groupBy("root").agg(F.min("id").alias("component"))
    return stored(found.join(smallest, "root").select("id", "component"), "components")
