"""Texts: near-duplicates, languages, mixing and packing against plain
Python on small rows built here, odd ones included."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import regex
from tokenizers import Tokenizer

import corpus_pipeline
from ebbtide.llm import near_text
from ebbtide.llm.language import NOT_LETTERS, UNKNOWN, fit_languages, identify_languages, with_known_language
from ebbtide.llm.mixing import mix_sources, mixed_documents, source_targets
from ebbtide.llm.near_text import near_duplicate_groups, without_near_duplicates
from ebbtide.llm.packing import byte_pair_encoding, cutting_patterns, pack_pieces, token_pieces, training_sequences

DOCS = "doc_id long, text string, lang string, source string"


def words(rng: random.Random, n: int, letters: str = "abcdefgh") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(1, 5))) for _ in range(n)]


def shingles(text: str | None) -> set:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return set(zip(found, found[1:])) if len(found) > 1 else {tuple(found)} if found else set()


def brute_force_groups(texts: dict[int, str | None]) -> dict[int, int]:
    sets, group = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.fixture(scope="module")
def copies() -> dict[int, str | None]:
    """Made-up texts: unrelated ones, a crowd of near copies, exact copies,
    pairs around the threshold, and empty ones."""
    rng = random.Random(3)
    texts: list[str | None] = [None, "", " \t\n", "One", "one", "ONE two", "Été one", "été one"]
    texts += [" ".join(words(rng, rng.randint(5, 80))) for _ in range(60)]
    base = words(rng, 120)
    for _ in range(70):
        changed = list(base)
        changed[rng.randrange(120)] = "changed" + str(rng.random())
        texts.append(" ".join(changed))
    texts += [" ".join(base).upper()] * 20
    for changes in range(1, 14):
        own = words(rng, 100)
        other = [w + "x" if k % 8 == 0 and k // 8 < changes else w for k, w in enumerate(own)]
        texts += [" ".join(own), "\n".join(other)]
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_near_duplicates_equal_brute_force(spark, copies):
    docs = spark.createDataFrame([(i, t, None, None) for i, t in copies.items()], DOCS)
    found = {r["doc_id"]: r for r in near_duplicate_groups(docs).collect()}
    expected = brute_force_groups(copies)
    assert {i: r["component_id"] for i, r in found.items()} == expected
    assert all(found[i]["n_shingles"] == len(shingles(t)) for i, t in copies.items())
    stay = {r["doc_id"] for r in without_near_duplicates(docs).collect()}
    assert stay == {i for i, g in expected.items() if i == g}


def test_no_pair_is_lost_among_texts_of_one_template(spark):
    """Made-up letters: a long common passage, own words, and some true pairs
    just above the threshold."""
    rng = random.Random(5)
    passage, texts = words(rng, 160, "abcdefghijklmnop"), []
    for k in range(500):
        own = [f"own{k}x{i}" for i in range(40)]
        texts.append(" ".join(passage + own))
        if k % 10 == 0:
            texts.append(" ".join(passage + own[:20] + [f"new{k}x{i}" for i in range(20)]))
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    expected = brute_force_groups(dict(enumerate(texts)))
    assert sum(i != g for i, g in expected.items()) == 50
    assert {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(docs).collect()} == expected


def test_copies_that_differ_meet_at_their_original(spark):
    """Made-up copies of one text, each with its own seven changes: similar to it,
    but not to each other."""
    rng = random.Random(6)
    original = [f"w{k}" for k in range(150)]
    texts = [" ".join(original)]
    for k in range(200):
        changed = set(rng.sample(range(1, 149, 3), 7))
        texts.append(" ".join(f"own{k}x{i}" if i in changed else w for i, w in enumerate(original)))
    texts[0], texts[120] = texts[120], texts[0]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    described = docs.select("id", near_text._described(2)("text").alias("d")).select("id", "d.*")
    pairs = near_text.leading_neighbours(near_text.regions(described), 80).collect()
    assert {r["b"] for r in pairs if r["a"] == 120} == {*range(201)} - {120}


def test_corpus_keeps_short_texts_that_differ_in_a_word(spark):
    """Made-up texts of 30 words, and of 200 where one changed word is little."""
    short, long = ([f"w{k}" for k in range(start, end)] for start, end in ((0, 30), (100, 300)))
    changed = lambda own: " ".join([*own[:15], "other", *own[16:]])
    texts = [" ".join(short), changed(short), " ".join(long), changed(long)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    assert {r["doc_id"] for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()} == {0, 1, 2}


def test_no_documents(spark):
    none = spark.createDataFrame([], DOCS)
    assert near_duplicate_groups(none).count() == 0
    assert mix_sources(none).count() == 0
    assert identify_languages(none, fit_languages(none)).count() == 0


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(words(rng, 40, ("abcde", "defgh")[i % 2])), ("aa", "bb")[i % 2], None) for i in range(200)]
    rows += [(900, None, "aa", None), (901, "", "aa", None), (902, "12 ... !", "bb", None), (903, "abba", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    model = fit_languages(docs.where("doc_id % 5 > 0"))
    found = {r["doc_id"]: r for r in identify_languages(docs, model).collect()}
    held_out = range(0, 200, 5)
    assert sum(found[i]["lang_pred"] == rows[i][2] for i in held_out) >= 0.97 * len(held_out)
    assert [found[i]["lang_pred"] for i in (900, 901, 902)] == [UNKNOWN] * 3
    assert found[903]["lang_pred"] == "aa"
    kept = {r["doc_id"] for r in with_known_language(docs, ["aa"]).collect()}
    assert kept <= {i for i in found if found[i]["lang_pred"] == "aa"} and len(kept) > 80
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_words_keep_their_vowel_signs(spark):
    """Known words in scripts whose vowels are marks are found again in texts."""
    hindi, marathi = "यह हिन्दी का वाक्य है", "हे मराठी वाक्य आहे"
    rows = [(i, (hindi, marathi)[i % 2], ("hi", "mr")[i % 2], None) for i in range(20)]
    model = fit_languages(spark.createDataFrame(rows, DOCS))
    assert {*hindi.split(), *marathi.split()} == {*model.words}
    assert all(regex.split(NOT_LETTERS, text) == text.split() for text in (hindi, marathi))


def test_targets_fill_small_sources_first(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 500), (None, 100)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in source_targets(sizes).collect()}
    # 2,415 words to share by 5, 2, 1, 5; a and the null source are full at twice their size.
    assert found["a"] == 20 and found[None] == 200
    assert found["b"] == pytest.approx(2195 * 2 / 3) and found["c"] == pytest.approx(2195 / 3)


def test_mix_takes_each_budget(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(words(rng, rng.randint(0, 30))), None, rng.choice(["a", "b", "c", None])) for i in range(400)]
    rows += [(1000, None, None, "a"), (1001, "x", None, "only")]
    docs = spark.createDataFrame(rows, DOCS)
    found = mix_sources(docs).collect()
    source = {r[0]: r[3] for r in rows}
    for name in {*source.values()}:
        own = [r for r in found if source[r["doc_id"]] == name]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], abs=1)
    assert all(r["taken"] <= 2 * r["size"] for r in found)
    assert sorted(map(tuple, found)) == sorted(map(tuple, mix_sources(docs).collect()))
    # Other columns don't matter, whatever their names.
    mixed = mixed_documents(docs.selectExpr("*", "7 AS copies", "0 AS cut", "0 AS epochs"))
    times = Counter(r["doc_id"] for r in mixed.collect())
    assert times == Counter({r["doc_id"]: r["copies"] for r in found if r["copies"]}) and mixed.columns[-3:] == ["copies", "cut", "epochs"]


def test_patterns_cut_every_item_once():
    rng = np.random.default_rng(0)
    for demand in (np.zeros(64, int), rng.integers(0, 50, 64), np.eye(1, 64, 40, dtype=int)[0] * 7):
        cut, bins = np.zeros(64, int), 0
        for n, pattern in cutting_patterns(demand):
            assert sum(s * c for s, c in pattern.items()) <= 64
            bins += n
            for s, c in pattern.items():
                cut[s - 1] += n * c
        assert (cut == demand).all()
    assert bins == 7  # two items of size 41 don't share a bin
    # Filled largest first, 4 + 4 and 3 + 3 + 3 waste room; 4 + 3 + 3 fills a bin of 10.
    mixed = cutting_patterns(np.array([0, 0, 40_000, 20_000, 0, 0, 0, 0, 0, 0]))
    assert mixed == [(20_000, {3: 2, 4: 1})]


def test_packed_tokens_are_the_documents(spark):
    """Text is cut, packed and read back; ids equal those of the tokenizer."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(4)
    texts = [None, "", "a  b \n\n c", "don't <|endoftext|> stop", "你好 \U0001f600 1,234.5", " lead", "trail \t"]
    texts += [" ".join(words(rng, rng.randint(1, 300))) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    packed = pack_pieces(token_pieces(docs, vocabulary, 64), 64).cache()
    tokenizer = Tokenizer.from_file(vocabulary)
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    sequences = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in training_sequences(packed).collect()}
    rebuilt: dict[int, dict] = {}
    for r in packed.collect():
        piece = sequences[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]]
        assert zlib.crc32(piece.tobytes()) == zlib.crc32(r["ids"])
        rebuilt.setdefault(r["doc_id"], {})[r["start"]] = piece.tolist()
    assert {i: sum((p[s] for s in sorted(p)), []) for i, p in rebuilt.items()} == ids
    assert len(sequences) <= 1.1 * sum(map(len, ids.values())) / 64 + 1


def test_a_process_keeps_one_encoding():
    """A second one for the next task would add to the memory of each worker."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert byte_pair_encoding(vocabulary) is byte_pair_encoding(vocabulary)
