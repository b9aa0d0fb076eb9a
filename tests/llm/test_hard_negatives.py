"""Hard negatives against brute force on small rows built here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbtide.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, score int"


def brute_force(rows: list[tuple]) -> set[tuple]:
    usable = {
        i: (np.floor(256 * np.array(v, float)).astype(int), label)
        for i, v, label, _ in rows
        if label is not None and v is not None and None not in v and np.isfinite(np.array(v, float)).all()
    }
    found = set()
    for anchor, (q, label) in usable.items():
        if anchor % 10:
            continue
        scores = sorted((-int(q @ x), i) for i, (x, _) in usable.items() if i != anchor and len(x) == len(q))
        same = [(i, -s) for s, i in scores if usable[i][1] == label][:5]
        for positive, score in same:
            inside = [(i, -s) for s, i in scores if usable[i][1] != label and 30 * score <= -100 * s <= 90 * score]
            found |= {(anchor, positive, k + 1, i, score, s) for k, (i, s) in enumerate(inside[:10])}
    return found


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up vectors: groups, exact copies, very long and very short ones, a
    rare label, and unusable ones."""
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(12, 20))
    near = centres[rng.integers(0, 12, 600)] + rng.normal(size=(600, 20)) * 0.7
    near[50:90] = near[50]
    near[100:110] *= 40
    near[120:130] *= 0.01
    rows = [(i, [float(np.float32(x)) for x in v], i % 3 if i % 97 else 9, 0) for i, v in enumerate(near)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 20, [nan] * 20, [inf] + [1.0] * 19, [None] + [1.0] * 19, [1.0, 2.0], [2.0, 1.0], [1.0, 1.0]]
    rows += [(1000 + 10 * i, v, i % 2, 0) for i, v in enumerate(odd)]
    return [*rows, (2000, rows[0][1], None, 0)]


def test_negatives_equal_brute_force(spark, rows, monkeypatch):
    """With shards so small that every anchor meets several."""
    monkeypatch.setattr(mining, "SHARD_VECTORS", 150)
    monkeypatch.setattr(mining, "BLOCK_ANCHORS", 40)
    table = spark.createDataFrame(rows, SCHEMA)
    found = mining.hard_negatives(table, F.col("vec_id") % 10 == 0)
    expected = brute_force(rows)
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 1000
    assert mining.hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_index_omits_dimensions_but_loses_no_pair():
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 64)) * np.linspace(2, 0.05, 64)
    tails = mining.tail_norms(vectors)
    for share in (0.9, 0.5, 0.1):
        least = share * tails[:, 0].max()
        index = mining.TailBoundIndex(vectors, tails, least)
        assert index.indexed.sum() < vectors.size
        found = index.candidates(vectors, tails, least * tails[:, 0])
        assert {*zip(*np.nonzero(vectors @ vectors.T >= least * tails[:, :1]))} <= {*zip(*found)}
