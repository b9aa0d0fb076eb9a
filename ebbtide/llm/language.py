"""Language identification, words first.

A word that the training texts hold is scored by how often each language uses
it.  Any other word is scored by its character n-grams, the longest that are
known at each position.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm.tables import read_table, text_udf

UNKNOWN = "und"
#: Training texts of each language; a larger corpus is sampled by id hash.
DOCS_PER_LANGUAGE = 1_000
#: Words of fewer uses than this in the training texts are left to n-grams.
LEAST_WORD_USES = 2
LONGEST_NGRAM = 4

#: What parts words: all but letters and the marks that belong to them.
NOT_LETTERS = r"[^\p{L}\p{M}]+"
#: Least score at which a text's language counts as known.
LEAST_SCORE = 0.6


class LanguageModel:
    """Log frequencies of words and n-grams in each language: where each is
    found in ``scores``, which has a column per language."""

    def __init__(self, languages: list[str], words: pd.DataFrame, ngrams: pd.DataFrame):
        self.languages = languages
        self.words = {w: k for k, w in enumerate(words.index)}
        self.ngrams = {g: k for k, g in enumerate(ngrams.index, len(words))}
        self.scores = np.concatenate([words.to_numpy(), ngrams.to_numpy()])

    def ngram_rows(self, word: str) -> list[int]:
        """Of an unseen word, the longest known n-gram at each position."""
        padded, found = f" {word} ", []
        for start in range(len(padded) - 1):
            for n in range(LONGEST_NGRAM, 0, -1):
                row = self.ngrams.get(padded[start : start + n])
                if row is not None:
                    found.append(row)
                    break
        return found

    def log_likelihood(self, text: str) -> np.ndarray:
        """Sum over the words of ``text``; the n-grams of an unseen word share
        the weight of one word."""
        rows, weights = [], []
        for word, uses in Counter(regex.split(NOT_LETTERS, text.lower())).items():
            row = self.words.get(word)
            if row is not None:
                rows.append(row)
                weights.append(uses)
            elif word and (found := self.ngram_rows(word)):
                rows += found
                weights += [uses / len(found)] * len(found)
        return np.array(weights) @ self.scores[rows] if rows else np.zeros(len(self.languages))


def fit_languages(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``docs``; rows without either are
    left out.  About ``docs_per_language`` texts of each language are used,
    chosen by a hash of ``doc_id``, so the model's size is bounded."""
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], pd.DataFrame(), pd.DataFrame())
    part = F.lit(0.0)
    for lang, n in sizes.items():
        part = F.when(F.col("lang") == lang, F.lit(min(1.0, docs_per_language / n))).otherwise(part)
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part * 1_000_000)
    words = (
        sample.select("lang", F.explode(F.split(F.lower("text"), NOT_LETTERS)).alias("word"))
        .where("word <> ''")
        .groupBy("lang", "word")
        .count()
        .persist()
    )
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    grams = [
        words.where(F.length("word") + 2 >= n).select(
            "lang",
            "count",
            F.explode(
                F.transform(F.sequence(F.lit(1), F.length("word") + 3 - n), lambda i, n=n: F.substring(padded, i, F.lit(n)))
            ).alias("word"),
        )
        for n in range(1, LONGEST_NGRAM + 1)
    ]
    all_grams = grams[0]
    for more in grams[1:]:
        all_grams = all_grams.unionByName(more)
    ngrams = all_grams.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    model = LanguageModel(languages, _log_frequencies(words, languages), _log_frequencies(ngrams, languages))
    words.unpersist()
    return model


def _log_frequencies(counts: DataFrame, languages: list[str]) -> pd.DataFrame:
    """One row per word, one column per language."""
    frequent = (
        counts.groupBy("word")
        .agg(F.sum("count").alias("uses"), F.map_from_entries(F.collect_list(F.struct("lang", "count"))).alias("by"))
        .where(F.col("uses") >= LEAST_WORD_USES)
        .select("word", F.array(*[F.coalesce(F.col("by")[lang], F.lit(0)) for lang in languages]).alias("n"))
        .toPandas()
    )
    table = np.array(frequent["n"].to_list(), float).reshape(-1, len(languages))
    logs = np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * max(len(table), 1)))
    return pd.DataFrame(logs - logs.mean(axis=1, keepdims=True), index=frequent["word"])


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred`` and ``score`` (the probability, 0 to 1, that
    the model gives it).  The whole text counts.  A null text, a text without
    letters, or a model without languages gives ``und`` and 0; ties go to the
    first language in code-point order."""

    @text_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = []
            for text in texts:
                if not text or not model.languages or not any(map(str.isalpha, text)):
                    found.append((UNKNOWN, 0.0))
                    continue
                total = model.log_likelihood(text)
                odds = np.exp(total - total.max())
                best = int(odds.argmax())
                found.append((model.languages[best], float(odds[best] / odds.sum())))
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    return predict(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` of every text."""
    kept = [docs[c] for c in docs.columns if c not in ("lang_pred", "score", "_found")]
    return docs.select(*kept, predict_language(docs["text"], model).alias("_found")).select(
        *[c for c in docs.columns if c not in ("lang_pred", "score", "_found")], "_found.lang_pred", "_found.score"
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of documents that training never sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from those not held out."""
    docs = read_table(spark, source_dir, "documents")
    model = fit_languages(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def with_known_language(docs: DataFrame, languages: Sequence[str] | None = None, least_score: float = LEAST_SCORE) -> DataFrame:
    """Rows of ``docs`` whose text is in one of ``languages`` (any learnt one, if
    not given) with a score of ``least_score`` or more, learnt from the labelled
    rows that are not held out.  Texts of a word or two that several languages
    have, and texts without letters, go."""
    model = fit_languages(docs.where(~held_out()))
    found = predict_language(docs["text"], model)
    wanted = found["lang_pred"].isin(*languages) if languages is not None else found["lang_pred"] != UNKNOWN
    return docs.where(wanted & (found["score"] >= least_score))
