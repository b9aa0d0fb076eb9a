"""The class-based language model against plain counts and brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ebbtide.llm import class_model
from ebbtide.llm.class_model import ENDINGS, best_class, fit_class_model, score_texts

DOCS = "doc_id long, text string, uses int"


def tokens(text: str | None) -> list[str]:
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), " "]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up sentences in which nouns and verbs take turns, rare words, and
    odd texts."""
    rng = random.Random(2)
    nouns, verbs = ([f"{kind}{k}" for k in range(30)] for kind in ("nx", "vy"))
    made = []
    for _ in range(400):
        words = [rng.choice(verbs if k % 2 else nouns) for k in range(rng.randint(2, 40))]
        words.insert(rng.randrange(len(words)), "rare" + str(rng.randrange(500)))
        made.append(" ".join(words))
    return [*made, None, "", " \n", "ÉTÉ Été Upper UPPER upper", "a\x1cb\x85c d e", "nx1 vy1 " * 50_000]


@pytest.fixture(scope="module", params=[class_model.LISTED_SHARE, 2e-5])
def fitted(spark, texts, request):
    """With all counts at hand, and with those of single uses in the table only."""
    class_model.LISTED_SHARE = request.param
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS)
    return fit_class_model(table, classes=8, rounds=8, least_share=1e-3)


def test_scores_equal_plain_counts(spark, texts, fitted):
    model, words = fitted
    counts = Counter(w for t in texts for w in tokens(t))
    total, kinds = sum(counts.values()), len(counts)
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(-1, "nx1 unseen vy2 Words", 0), (3, texts[3], 0)]
    found = score_texts(spark.createDataFrame(rows, DOCS), model, words).collect()
    assert (model.tokens, model.vocabulary, len(found)) == (total, kinds, len(rows))
    text_of = {i: t for i, t, _ in rows}
    for r in found:
        own = tokens(text_of[r["doc_id"]])
        base = sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in own)
        assert (r["n_tokens"], r["n_known"]) == (len(own), sum(counts[w] > 0 for w in own))
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
    assert score_texts(spark.createDataFrame([], DOCS), model, words).count() == 0


def test_probabilities_after_any_class_add_up_to_one(fitted):
    """Over all known words, and one unseen word in each group of rare ones."""
    model, words = fitted
    counts = {bytes(r["word"]): r["uses"] for r in words.collect()}
    units = model.units.of(list(counts))
    uses = np.array(list(counts.values()))
    each = 10 ** model.unit[units] * np.where(units < ENDINGS, uses + 1, 1)
    for row in 10**model.after:
        known = (row[model.classes[units]] * each).sum()
        unseen = (row[model.classes[:ENDINGS]] * 10 ** model.unit[:ENDINGS]).sum()
        assert known + unseen == pytest.approx(1)


def test_classes_part_nouns_from_verbs_and_predict_unseen_texts(spark, texts, fitted):
    model, words = fitted
    class_of = lambda kind: {int(model.classes[model.units.of([f"{kind}{k}".encode()])[0]]) for k in range(30)}
    assert not class_of("nx") & class_of("vy")
    new = [(i, " ".join(f"{'vy' if k % 2 else 'nx'}{(7 * i + k * k) % 30}" for k in range(20)), 0) for i in range(50)]
    found = score_texts(spark.createDataFrame(new, DOCS), model, words).collect()
    assert all(r["score"] > r["base_score"] for r in found)


def test_chosen_class_is_the_most_likely_one():
    rng = np.random.default_rng(4)
    pairs, classes = rng.integers(0, 12, (400, 2)) ** 2 // 12, 4
    now = np.arange(12) % classes

    def likelihood(of: np.ndarray) -> float:
        table = np.zeros((classes, classes))
        np.add.at(table, (of[pairs[:, 0]], of[pairs[:, 1]]), 1)
        return sum((x[x > 0] * np.log(x[x > 0])).sum() * s for x, s in ((table, 1), (table.sum(0), -1), (table.sum(1), -1)))

    follows = np.zeros((classes, classes), np.int64)
    np.add.at(follows, (now[pairs[:, 0]], now[pairs[:, 1]]), 1)
    for unit in np.unique(pairs):
        near = np.zeros((3, classes), np.int64)
        for a, b in pairs:
            if a == b == unit:
                near[class_model.ITSELF, now[unit]] += 1
            elif a == unit:
                near[class_model.AFTER, now[b]] += 1
            elif b == unit:
                near[class_model.BEFORE, now[a]] += 1
        moved = [likelihood(np.where(np.arange(12) == unit, c, now)) for c in range(classes)]
        assert moved[best_class(int(now[unit]), near, follows)] == pytest.approx(max(moved))


def test_a_model_of_nothing_scores_everything(spark):
    nothing = spark.createDataFrame([], DOCS)
    model, words = fit_class_model(nothing, classes=4, rounds=1)
    (row,) = score_texts(spark.createDataFrame([(1, "some words", 0)], DOCS), model, words).collect()
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (3, 0, 0) and math.isfinite(row["score"])
