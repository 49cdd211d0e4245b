"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.session import store


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b); component is the smallest id reachable.

    Each round maps every id to the neighbour, or itself, with the smallest
    hash and replaces the links' ends by it.  Hashes differ by round, so chains
    shrink by a constant share and stars at once; every step is a join or a
    grouped minimum, which Spark combines before the shuffle.
    """
    edges = store(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    first = edges
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        order = [F.struct(F.xxhash64(c, F.lit(len(steps))).alias("h"), F.col(c).alias("id")) for c in ("a", "b")]
        heads = both.groupBy("a").agg(F.least(F.min(order[1]), F.min(order[0]))["id"].alias("head"))
        heads = store(heads.withColumnRenamed("a", "id"), "heads")
        steps.append(heads)
        left = heads.select(F.col("id").alias("a"), F.col("head").alias("x"))
        right = heads.select(F.col("id").alias("b"), F.col("head").alias("y"))
        moved = edges.join(left, "a").join(right, "b").where("x <> y")
        edges = store(moved.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    if not steps:
        return first.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = steps[0]
    for heads in steps[1:]:
        onward = heads.select(F.col("id").alias("head"), F.col("head").alias("next"))
        found = found.join(onward, "head", "left").select("id", F.coalesce("next", "head").alias("head"))
    found = store(found, "heads")
    names = found.groupBy("head").agg(F.min("id").alias("component"))
    return found.join(names, "head").select("id", "component")
