"""Near-duplicate embeddings by products of int8 tiles.

Vectors of one label are dealt into tiles; every pair of tiles is one small
matrix product of 8-bit values.  Each vector's rounding error is known, so the
product tells for sure which pairs can't reach the threshold; only the others
are computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm.links import connected_groups
from ebbtide.llm.tables import read_table, written

LEAST_COSINE = 0.98
TILE_VECTORS = 1024


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` has a direction: not null, no null or
    non-finite component, not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.where(
        F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: F.coalesce(finite(x), F.lit(False)))
        & F.exists("embedding", lambda x: x != 0)
    )


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit values, scale and exact length of the rounding error of each row
    of unit vectors."""
    scale = np.abs(unit).max(axis=1) / 127
    values = np.rint(unit / scale[:, None]).astype(np.int8)
    error = np.linalg.norm(unit - values * scale[:, None], axis=1)
    return values, scale, error


def possible_pairs(left: np.ndarray, right: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of unit vectors whose product may reach ``least``.

    With u = s q + e for both sides, the product differs from the 8-bit one by
    at most |e| + |f| + |e| |f|, as a rounded vector is at most 1 + |e| long;
    a pair is left out only when even that can't lift it to ``least``."""
    (p, s, e), (q, t, f) = quantised(left), quantised(right)
    # Whole numbers below 2^24 are exact in single precision.
    exact = np.float32 if left.shape[1] * 127**2 < 1 << 24 else np.float64
    product = (p.astype(exact) @ q.astype(exact).T) * np.outer(s, t)
    bound = e[:, None] * (1 + f) + f * (1 + e[:, None]) + np.outer(e, f) + 1e-6
    return np.nonzero(product + bound >= least)


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids that the links a-b name, and the smallest id each reaches."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(ids))
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        a, b, low, high = (x[low < high] for x in (a, b, low, high))
        np.minimum.at(root, high, low)
        while (root[root] < root).any():
            root = root[root]
    return ids, ids[root]


def _compare_tiles(least: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Of each vector in two tiles: the copies it links with, and the
        smallest id it reaches by links inside the tiles."""
        one = rows["tile"].to_numpy() == rows["first"].iloc[0]
        same = rows["first"].iloc[0] == rows["second"].iloc[0]
        left, right = rows[one], rows if same else rows[~one]
        found = []
        # Vectors of different length have no cosine.
        for size, own in left.groupby(left["embedding"].map(len)):
            other = right[right["embedding"].map(len) == size]
            if other.empty:
                continue
            u, v = (np.stack(x["embedding"].to_numpy()).astype(np.float64) for x in (own, other))
            u_length, v_length = np.linalg.norm(u, axis=1), np.linalg.norm(v, axis=1)
            i, j = possible_pairs(u / u_length[:, None], v / v_length[:, None], least)
            a, b = own["id"].to_numpy()[i], other["id"].to_numpy()[j]
            i, j, a, b = (x[a != b] for x in (i, j, a, b))
            close = np.zeros(len(i), bool)
            for at in range(0, len(i), 65536):
                part = slice(at, at + 65536)
                dots = (u[i[part]] * v[j[part]]).sum(axis=1)
                close[part] = dots / (u_length[i[part]] * v_length[j[part]]) >= least
            i, j, a, b = (x[close] for x in (i, j, a, b))
            found.append(pd.DataFrame({"id": a, "linked": b, "copies": other["copies"].to_numpy()[j]}))
            if not same:
                found.append(pd.DataFrame({"id": b, "linked": a, "copies": own["copies"].to_numpy()[i]}))
        links = pd.concat(found) if found else pd.DataFrame({"id": [], "linked": [], "copies": []})
        copies = links.groupby("id")["copies"].sum()
        ids, smallest = smallest_reachable(links["id"].to_numpy("int64"), links["linked"].to_numpy("int64"))
        return pd.DataFrame({"id": ids, "linked": smallest, "copies": copies.reindex(ids).to_numpy("int64")})

    return compare


def near_duplicate_vectors(
    vectors: DataFrame, least_cosine: float = LEAST_COSINE, tile_vectors: int = TILE_VECTORS
) -> DataFrame:
    """Group embeddings that are linked by near-duplicates.

    ``vectors`` has ``vec_id`` (unique, not null), ``embedding`` and
    ``label``.  Vectors of one label are linked when their cosine, in double
    precision, is at least ``least_cosine``; a null label or an unusable
    vector has no links.  Returns ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id reachable by links, itself
    included) and ``kept`` (it is that id).

    Equal vectors of a label are one vector with a number of copies, so a
    large group of copies costs no more than one.  A task holds two tiles and
    returns one row per vector, never the pairs; a label with a third of all
    vectors has as many more tasks.
    """
    usable = usable_vectors(vectors).where("label IS NOT NULL").select("vec_id", "label", "embedding")
    classes = written(
        usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")),
        "equal-vectors",
    )
    sizes = classes.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / tile_vectors).cast("int").alias("tiles"))
    tiled = classes.join(sizes, "label").withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
    meetings = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "label",
        F.least("tile", "other").alias("first"),
        F.greatest("tile", "other").alias("second"),
        "tile",
        "id",
        "copies",
        "embedding",
    )
    linked = written(
        meetings.groupBy("label", "first", "second").applyInPandas(
            _compare_tiles(least_cosine), "id long, linked long, copies long"
        ),
        "linked-vectors",
    )
    groups = connected_groups(linked, "id", "linked")
    totals = linked.groupBy("id").agg(F.sum("copies").alias("others"))
    of_class = (
        classes.join(totals, "id", "left")
        .join(groups, "id", "left")
        .select(
            F.col("id").alias("class_id"),
            F.col("label").alias("l"),
            F.col("embedding").alias("e"),
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    members = usable.join(of_class, (F.col("label") == F.col("l")) & (F.col("embedding") == F.col("e"))).select(
        F.col("vec_id").alias("id"), "n_links", "component_id"
    )
    return vectors.select("vec_id").join(members, F.col("vec_id") == F.col("id"), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding."""
    return near_duplicate_vectors(read_table(spark, source_dir, "embeddings"))
