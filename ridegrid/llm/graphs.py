"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.storage import stage


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every end of ``edges`` (a, b): the smallest id it reaches.

    Each round joins every node to the smallest of its neighbours and contracts
    the graph, until no edge is left; then the joins are followed down. Rounds
    grow with the logarithm of the longest path, and stars take one.
    """
    left = stage(edges.select("a", "b").where("a <> b").distinct(), "edges")
    rounds = []
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = stage(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("to"))
                       .select("id", F.least("id", "to").alias("to")), "joined")
        rounds.append(joined)
        first = joined.select(F.col("id").alias("a"), F.col("to").alias("a_to"))
        second = joined.select(F.col("id").alias("b"), F.col("to").alias("b_to"))
        left = stage(left.join(first, "a").join(second, "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
                     .where("a <> b").distinct(), "edges")
    if not rounds:
        return left.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = rounds[0].withColumnRenamed("to", "component")
    for joined in rounds[1:]:
        # what a later round no longer holds had already arrived
        found = found.join(joined.select(F.col("id").alias("component"), "to"), "component", "left").select(
            "id", F.coalesce("to", "component").alias("component"))
    return found
