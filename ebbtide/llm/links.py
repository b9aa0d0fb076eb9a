"""Connected groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.tables import written


def connected_groups(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Columns ``id`` and ``component_id`` (smallest id of the connected
    group) for every id that ``links`` names.

    The graph is contracted: each id moves to the neighbour of smallest
    priority (a hash of the id, so that chains of any order shrink by a
    constant share per round), links between the same two groups merge, and
    rounds repeat until no link is left.  Every step is a join or a grouped
    minimum, so a hub with very many links is reduced before the shuffle.
    Null ends and links of an id with itself are ignored.
    """
    edges = (
        links.select(F.col(left).alias("a"), F.col(right).alias("b"))
        .where("a IS NOT NULL AND b IS NOT NULL AND a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    edges = written(edges, "links")
    labels = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("label", F.col("id"))
    while not edges.isEmpty():
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b").alias("p"), F.col("b").alias("to"))).alias("n"))
        moves = written(
            nearest.select(
                F.col("a").alias("label"),
                F.least("n", F.struct(F.xxhash64("a").alias("p"), F.col("a").alias("to")))["to"].alias("to"),
            ),
            "moves",
        )
        labels = written(
            labels.join(moves, "label", "left").select("id", F.coalesce("to", "label").alias("label")), "labels"
        )
        edges = written(
            edges.join(moves.select(F.col("label").alias("a"), F.col("to").alias("a2")), "a")
            .join(moves.select(F.col("label").alias("b"), F.col("to").alias("b2")), "b")
            .where("a2 <> b2")
            .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
            .distinct(),
            "links",
        )
    smallest = labels.groupBy("label").agg(F.min("id").alias("component_id"))
    return labels.join(smallest, "label").select("id", "component_id")
