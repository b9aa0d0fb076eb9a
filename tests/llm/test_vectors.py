"""Embeddings against brute force on small rows built here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbtide.llm.links import connected_groups
from ebbtide.llm.near_vectors import near_duplicate_vectors, possible_pairs
from ebbtide.llm.nearest import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up vectors: near and exact copies, several labels, and unusable ones."""
    rng = np.random.default_rng(7)
    base = rng.normal(size=(30, 16))
    near = base[rng.integers(0, 30, 200)] + rng.normal(size=(200, 16)) * rng.choice([0, 0.05, 0.2], (200, 1))
    found = [(i, [float(np.float32(x)) for x in v], i % 3) for i, v in enumerate(near)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 16, [nan] * 16, [inf] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    return found + [(500 + i, v, 0) for i, v in enumerate(odd)] + [(600, found[0][1], None), (601, found[0][1], None)]


def cosines(rows) -> tuple[list[int], np.ndarray]:
    usable = [r for r in rows if r[0] < 500 or r[0] >= 600]
    v = np.array([r[1] for r in usable], float)
    length = np.sqrt((v * v).sum(axis=1))
    return [r[0] for r in usable], v @ v.T / np.outer(length, length)


def test_near_duplicate_vectors_equal_brute_force(spark, rows):
    ids, cosine = cosines(rows)
    label = {r[0]: r[2] for r in rows}
    links = {i: set() for i in label}
    for a, i in enumerate(ids):
        for b, j in enumerate(ids):
            if i != j and label[i] is not None and label[i] == label[j] and cosine[a, b] >= 0.98:
                links[i].add(j)
    group = {i: i for i in links}
    for _ in links:
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in links}
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), tile_vectors=16).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found} == {
        i: (len(links[i]), group[i], group[i] == i) for i in links
    }


def test_chain_of_links_is_one_group(spark):
    """Made-up vectors ten degrees apart: only 3-2, 2-4 and 4-1 are links."""
    turns = {3: 0, 2: 10, 4: 20, 1: 30}
    rows = [(i, [float(np.cos(np.radians(t))), float(np.sin(np.radians(t)))], 0) for i, t in turns.items()]
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {1: (1, 1), 2: (2, 1), 3: (1, 1), 4: (2, 1)}


def test_rounding_bound_loses_no_pair():
    rng = np.random.default_rng(1)
    u = rng.normal(size=(300, 8))
    u /= np.linalg.norm(u, axis=1, keepdims=True)
    for least in (0.5, 0.9, 0.98):
        assert {*zip(*np.nonzero(u @ u.T >= least))} <= {*zip(*possible_pairs(u, u, least))}


def test_exact_search_equals_brute_force(spark, rows):
    ids, cosine = cosines(rows)
    expected = {}
    for a, i in enumerate(ids):
        if i % 10 == 0:
            others = sorted((-round(cosine[a, b], 12), j) for b, j in enumerate(ids) if j != i)
            expected[i] = [j for _, j in others[:5]]
    table = spark.createDataFrame(rows, SCHEMA)
    found: dict[int, list] = {}
    for r in nearest_vectors(table, F.col("vec_id") % 10 == 0, shard_vectors=64).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert {i: v for i, v in found.items() if i < 500 or i >= 600} == expected
    assert nearest_vectors(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_vectors_that_are_all_equally_far_apart(spark):
    """Made-up vectors with a single 1 each: every cosine is 0."""
    rows = [(i, [float(k == i) for k in range(1300)], 0) for i in range(1300)]
    found = nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 7).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(i, 0.0) for i in range(5)]


def test_long_chains_and_hubs_are_one_group(spark):
    chain = [(i, i + 1) for i in range(40)]
    hub = [(100, i) for i in range(101, 200)]
    links = spark.createDataFrame([*chain, *hub, (300, 300), (None, 5), (7, 7)], "a long, b long")
    found = {r["id"]: r["component_id"] for r in connected_groups(links).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 200)}
