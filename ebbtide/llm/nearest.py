"""Nearest neighbours of query vectors by vantage-point trees.

Vectors are dealt into shards.  A shard's tree splits them by distance to a
vantage point; the triangle inequality tells which side can't hold a nearer
vector than those found.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.llm.near_vectors import usable_vectors
from ebbtide.llm.tables import read_table, row_blocks

NEIGHBOURS = 5
SHARD_VECTORS = 8192
QUERY_VECTORS = 4096
LEAF_VECTORS = 128
#: Above 1, sides are skipped sooner than the inequality allows; 1 is exact.
PRUNING = 1.0


class VantageTree:
    """Unit vectors split by distance to vantage points."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray | None = None):
        rows = np.arange(len(vectors)) if rows is None else rows
        self.vectors, self.rows, self.inside, self.outside = vectors, rows, None, None
        if len(rows) <= LEAF_VECTORS:
            return
        # The vector farthest from the first spreads the others widest.
        self.point = vectors[rows[(vectors[rows] @ vectors[rows[0]]).argmin()]]
        distance = _distance(vectors[rows] @ self.point)
        # Halves by rank, as any number of vectors may be equally far away.
        order, half = np.argsort(distance, kind="stable"), len(rows) // 2
        self.radius = float(distance[order[half]])
        self.inside, self.outside = VantageTree(vectors, rows[order[:half]]), VantageTree(vectors, rows[order[half:]])

    def search(self, queries: np.ndarray, at: np.ndarray, best: np.ndarray, found: np.ndarray, pruning: float) -> None:
        """Improve ``best`` (cosines, highest first) and ``found`` (rows) of
        the queries numbered ``at``."""
        if not len(at):
            return
        if self.inside is None:
            cosines = np.concatenate([best[at], queries[at] @ self.vectors[self.rows].T], axis=1)
            rows = np.concatenate([found[at], np.broadcast_to(self.rows, (len(at), len(self.rows)))], axis=1)
            # Ties, but for rounding, go to the first row.
            order = np.lexsort((rows, -cosines.round(12)))[:, : best.shape[1]]
            best[at], found[at] = np.take_along_axis(cosines, order, 1), np.take_along_axis(rows, order, 1)
            return
        distance = _distance(queries[at] @ self.point)
        near = distance < self.radius
        for first, second, own in ((self.inside, self.outside, near), (self.outside, self.inside, ~near)):
            first.search(queries, at[own], best, found, pruning)
            reach = _distance(best[at[own], -1]) / pruning + 1e-7
            second.search(queries, at[own][np.abs(distance[own] - self.radius) <= reach], best, found, pruning)


def _distance(cosine: np.ndarray) -> np.ndarray:
    """Euclidean distance of unit vectors, a metric that falls with cosine."""
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    neighbours: int = NEIGHBOURS,
    pruning: float = PRUNING,
    shard_vectors: int = SHARD_VECTORS,
) -> DataFrame:
    """The ``neighbours`` vectors of largest cosine for each query vector.

    ``vectors`` has ``vec_id`` (unique, not null) and ``embedding``; rows for
    which ``is_query`` holds are the queries, and every other row is a
    candidate.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, the cosine in double precision; ties go to the smaller id.
    Unusable vectors, and those of another length than the query's, take no
    part.  ``pruning`` above 1 trades recall for speed.

    Of equal vectors only as many as can appear in one answer are searched.
    A task searches one shard for one block of queries, so its memory has a
    fixed bound whatever the table's size.
    """
    usable = usable_vectors(vectors.select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("_query")))
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    kept = usable.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= neighbours + 1)
    blocks = row_blocks(usable.where("_query").count(), QUERY_VECTORS)
    shards = row_blocks(usable.count(), shard_vectors)
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    searched = kept.select("vec_id", "embedding", block(shards).alias("shard"), every(blocks).alias("queries"))
    asked = usable.where("_query").select("vec_id", "embedding", block(blocks).alias("queries"), every(shards).alias("shard"))
    # Room for the query itself and for copies that tie.
    room = 2 * (neighbours + 1)

    def search(queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        answers = []
        for size, own in queries.groupby(queries["embedding"].map(len)) if len(shard) else ():
            others = shard[shard["embedding"].map(len) == size].sort_values("vec_id")
            if others.empty:
                continue
            u, v = (np.stack(x["embedding"].to_numpy()).astype(np.float64) for x in (own, others))
            u_length, v_length = np.sqrt((u * u).sum(axis=1)), np.sqrt((v * v).sum(axis=1))
            best, found = np.full((len(u), room), -2.0), np.full((len(u), room), -1)
            VantageTree(v / v_length[:, None]).search(u / u_length[:, None], np.arange(len(u)), best, found, pruning)
            i, k = np.nonzero(found >= 0)
            j = found[i, k]
            # The same sum for equal vectors, so that copies tie exactly.
            score = (u[i] * v[j]).sum(axis=1) / (u_length[i] * v_length[j])
            ids = {"query_id": own["vec_id"].to_numpy()[i], "vec_id": others["vec_id"].to_numpy()[j]}
            answers.append(pd.DataFrame(ids | {"score": score}))
        return pd.concat(answers) if answers else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["queries", "shard"]
    found = asked.groupBy(*keys).cogroup(searched.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.where("query_id <> vec_id")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five nearest embeddings of every fiftieth one."""
    return nearest_vectors(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)
