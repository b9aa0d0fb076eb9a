"""Hard negatives for training embedding models.

For an anchor and a row of its own label, the useful negatives are rows of
other labels that score close to that positive, but not so close that the
label may be wrong.  They are found by threshold joins: an inverted index holds
only the leading dimensions of each vector, as far as the norm of the rest
could still lift a score to the threshold, and the threshold falls until every
window of scores is full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.llm.tables import row_blocks, written

POSITIVES, NEGATIVES = 5, 10
#: Least and most percent of the positive's score that a negative has.
LEAST_PERCENT, MOST_PERCENT = 30, 90
#: Vectors are compared as whole numbers, so that equal scores are equal.
SCALE = 256
SHARD_VECTORS, BLOCK_ANCHORS = 8192, 4096
#: Anchors whose scores with a shard are in memory at once.
TOGETHER = 128
#: Thresholds tried in turn, as shares of the highest score that norms allow;
#: after them every row is scored.
THRESHOLDS = (0.8, 0.6, 0.4, 0.2, 0.1)
#: Dimensions are indexed so many at a time.
STEP = 8
#: Norms are taken to be off by at most this share.
ROUNDING = 1e-9


def tail_norms(vectors: np.ndarray) -> np.ndarray:
    """Norm of what is left of each vector from every dimension on."""
    tails = np.sqrt(np.cumsum((vectors * vectors)[:, ::-1], axis=1)[:, ::-1])
    return np.concatenate([tails, np.zeros((len(vectors), 1))], axis=1)


class TailBoundIndex:
    """Leading dimensions of the vectors that can have a product of ``least``
    with a vector of norm 1."""

    def __init__(self, vectors: np.ndarray, tails: np.ndarray, least: float):
        size = vectors.shape[1]
        indexed = np.minimum(-(-(tails[:, :-1] >= least - ROUNDING * abs(least)).sum(axis=1) // STEP) * STEP, size)
        # The longest first: the rows that a dimension lists are then a prefix.
        self.rows = np.argsort(-indexed, kind="stable")[: np.count_nonzero(indexed)]
        self.indexed, self.vectors = indexed[self.rows], vectors[self.rows]
        self.rest = tails[self.rows, self.indexed]
        self.listed = [(at, np.count_nonzero(self.indexed > at)) for at in range(0, size, STEP)]

    def candidates(self, asked: np.ndarray, asked_tails: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index pairs of asked vectors and rows whose product may reach the
        asked vector's ``least``."""
        partial = np.zeros((len(asked), len(self.rows)))
        for at, n in self.listed:
            partial[:, :n] += asked[:, at : at + STEP] @ self.vectors[:n, at : at + STEP].T
        partial += asked_tails[:, self.indexed] * self.rest
        partial += ROUNDING * np.abs(partial)
        i, j = np.nonzero(partial >= least[:, None])
        return i, self.rows[j]


def matches_in_windows(
    anchors: pd.DataFrame, shard: pd.DataFrame, same_label: bool, most: int
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each anchor and each of its ``windows`` (key, low, high) the ids and
    scores of the ``most`` highest rows of the shard from low to high, of the
    anchor's label or of any other one."""
    shard = shard.sort_values("vec_id")
    asked, vectors = (np.floor(SCALE * np.stack(x["embedding"].to_numpy()).astype(np.float64)) for x in (anchors, shard))
    ids, labels = shard["vec_id"].to_numpy(), shard["label"].to_numpy()
    own_ids, own_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    windows = [[(w["key"], w["low"], w["high"]) for w in own] for own in anchors["windows"]]
    highest, lowest = (np.array([f(w[k] for w in own) for own in windows], float) for k, f in ((2, max), (1, min)))
    tails, asked_tails = tail_norms(vectors), tail_norms(asked)
    asked_whole, whole = asked.astype(np.int64), vectors.astype(np.int64)
    left = np.arange(len(anchors))
    for share in (*THRESHOLDS, None):
        longest = tails[:, 0].max()
        index = TailBoundIndex(vectors, tails, -1.0 if share is None else share * longest)
        least = np.full(len(anchors), -np.inf) if share is None else share * longest * asked_tails[:, 0]
        # An anchor waits while all its windows lie below the threshold; one of
        # zeros, which no norm tells rows apart for, waits for the last round.
        if share is not None:
            least[asked_tails[:, 0] == 0] = np.inf
        ready = left[least[left] <= highest[left]]
        full = []
        for start in range(0, len(ready), TOGETHER):
            some = ready[start : start + TOGETHER]
            i, j = index.candidates(asked[some], asked_tails[some], np.maximum(least[some], lowest[some]))
            wanted = ((labels[j] == own_labels[some[i]]) == same_label) & (ids[j] != own_ids[some[i]])
            i, j = i[wanted], j[wanted]
            scores = np.zeros(len(i), np.int64)
            for at in range(0, len(i), 65536):
                part = slice(at, at + 65536)
                scores[part] = (asked_whole[some[i[part]]] * whole[j[part]]).sum(axis=1)
            above = scores >= least[some[i]]
            i, j, scores = i[above], j[above], scores[above]
            order = np.lexsort((j, -scores, i))
            i, j, scores = i[order], j[order], scores[order]
            ends = np.searchsorted(i, np.arange(len(some) + 1))
            for k, anchor in enumerate(some):
                own, best = j[ends[k] : ends[k + 1]], scores[ends[k] : ends[k + 1]]
                found = []
                for key, low, high in windows[anchor]:
                    inside = np.flatnonzero((best >= low) & (best <= high))[:most]
                    found.append((int(own_ids[anchor]), key, ids[own[inside]], best[inside]))
                    if len(inside) < most and low < least[anchor]:
                        break
                else:
                    full.append(anchor)
                    yield from found
        left = np.setdiff1d(left, full)


def highest_in_windows(anchors: DataFrame, vectors: DataFrame, same_label: bool, most: int) -> DataFrame:
    """``anchor_id``, ``key``, ``vec_id``, ``score`` and ``rank`` (from 1) of the
    ``most`` rows of highest score in each window of each anchor.

    A task joins one block of anchors with one shard of the vectors, so its
    memory has a fixed bound; a label with a third of all rows is spread over
    all shards."""
    blocks, shards = row_blocks(anchors.count(), BLOCK_ANCHORS), row_blocks(vectors.count(), SHARD_VECTORS)
    dealt = lambda n, name: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(name)
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    asked = anchors.select("*", dealt(blocks, "block"), every(shards, "shard"))
    # Columns of their own, as both sides may come from one table.
    own = [F.col(c).alias(c) for c in ("vec_id", "embedding", "label")]
    searched = vectors.select(*own, dealt(shards, "shard"), every(blocks, "block"))

    def search(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"anchor_id": [], "key": [], "vec_id": [], "score": []}, dtype="int64")]
        for size, own in asked.groupby(asked["embedding"].map(len)):
            others = shard[shard["embedding"].map(len) == size]
            for anchor, key, ids, scores in matches_in_windows(own, others, same_label, most) if len(others) else ():
                found.append(pd.DataFrame({"anchor_id": anchor, "key": key, "vec_id": ids, "score": scores}))
        return pd.concat(found)

    keys = ["block", "shard"]
    found = asked.groupBy(*keys).cogroup(searched.groupBy(*keys)).applyInPandas(
        search, "anchor_id long, key long, vec_id long, score long"
    )
    order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    most_percent: int = MOST_PERCENT,
) -> DataFrame:
    """Hard negatives of every anchor and each of its positives.

    ``vectors`` has ``vec_id`` (unique, not null), ``embedding`` and ``label``;
    other columns are ignored.  The score of two rows is the inner product of
    their vectors, each component times ``SCALE`` and rounded down; higher
    scores come first, ties go to the smaller id.  An anchor's positives are the
    first ``positives`` other rows of its label.  For each, the result has the
    first ``negatives`` rows of other labels whose score is from
    ``least_percent`` to ``most_percent`` of the positive's: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``,
    ``negative_score``.

    Rows with a null label, a null vector, or a null or non-finite component
    take no part; a vector of zeros does, with scores of 0.  Vectors of
    different length have no score.  Scores must stay below 2^50.  An anchor without
    positives, or a positive without negatives, has no rows; an empty table
    gives an empty result.
    """
    finite = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    usable = vectors.where("label IS NOT NULL AND embedding IS NOT NULL").where(F.forall("embedding", finite))
    rows = usable.select("vec_id", "embedding", "label")
    anchors = usable.where(is_anchor).select("vec_id", "embedding", "label")

    window = lambda key, low, high: F.struct(key.cast("long").alias("key"), low.alias("low"), high.alias("high"))
    any_score = window(F.lit(0), F.lit(-(1 << 63)), F.lit((1 << 63) - 1))
    closest = highest_in_windows(anchors.withColumn("windows", F.array(any_score)), rows, True, positives)
    found = closest.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    low = F.ceil(F.col("positive_score") * least_percent / 100)
    high = F.floor(F.col("positive_score") * most_percent / 100)
    windows = found.groupBy("anchor_id").agg(
        F.collect_list(window(F.col("positive_id"), low, high)).alias("windows"),
        F.map_from_entries(F.collect_list(F.struct("positive_id", "positive_score"))).alias("scores"),
    )
    windows = written(windows, "score-windows")
    asked = anchors.join(windows, anchors["vec_id"] == windows["anchor_id"])
    near = highest_in_windows(asked.select("vec_id", "embedding", "label", "windows"), rows, False, negatives)
    return near.join(windows.select("anchor_id", "scores"), "anchor_id").select(
        "anchor_id",
        F.col("key").alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        F.col("scores")[F.col("key")].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
