"""Scores of texts under a class-based n-gram language model.

Exchange clustering puts words that occur next to the same classes into one
class.  The probability of a word is that of its class after the class before
it, times that of the word in its class.

A word that makes up at least ``LEAST_SHARE`` of the corpus is clustered by
itself; there can't be more than ``1 / LEAST_SHARE`` of them, so their classes
fit every task.  Rarer words are clustered by their endings.  The counts of
those that make up ``LISTED_SHARE`` are at hand too; of all others they are
looked up in a table of all words.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm.tables import read_table, text_udf, written

LEAST_SHARE, LISTED_SHARE = 1e-5, 2e-6
#: Groups of rare words, by a hash of their last bytes.
ENDINGS, ENDING_BYTES = 1024, 3
CLASSES = 64
#: Rounds of exchange, in which many words change their class at once.
ROUNDS = 12
#: Distinct words, and pairs of words, that a task gathers before it passes on their counts.
WORDS_AT_ONCE, PAIRS_AT_ONCE = 500_000, 4_000_000
#: Uses that a class's overall frequency counts for after any other class.
PRIOR_USES = 20
#: The end of a text, counted as a word; no word has a space in it.
END = b" "


def words_of(text: str | None) -> list[bytes]:
    """Words of ``text`` between ASCII white space, A-Z lowered, and the end."""
    return [*(text or "").encode("utf-8").lower().split(), END]


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``uses`` in the column ``text`` of ``texts``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                uses.update(words_of(text))
                if len(uses) > WORDS_AT_ONCE:
                    yield pd.DataFrame({"word": uses.keys(), "uses": uses.values()})
                    uses.clear()
        yield pd.DataFrame({"word": uses.keys(), "uses": uses.values()})

    partial = texts.select("text").mapInPandas(count, "word binary, uses long")
    return partial.groupBy("word").agg(F.sum("uses").alias("uses"))


class Units:
    """What is clustered: frequent words, numbered from ``ENDINGS`` on, and
    below that the groups of all other words by their ending."""

    def __init__(self, frequent: list[bytes]):
        self.numbers = {word: k for k, word in enumerate(frequent, ENDINGS)}

    def __len__(self) -> int:
        return ENDINGS + len(self.numbers)

    def of(self, words: list[bytes]) -> np.ndarray:
        found = self.numbers.get
        return np.array([found(w) or zlib.crc32(w[-ENDING_BYTES:]) % ENDINGS for w in words], np.int64)


def neighbour_counts(texts: DataFrame, units: Units) -> DataFrame:
    """How often unit ``b`` follows unit ``a``: ``a``, ``b``, ``n``.  Before the
    first word of a text comes the end of another."""
    size = len(units)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, held = [np.zeros(0, np.int64)], 0

        def counted() -> pd.DataFrame:
            keys, n = np.unique(np.concatenate(waiting), return_counts=True)
            return pd.DataFrame({"a": keys // size, "b": keys % size, "n": n})

        for batch in batches:
            for text in batch["text"]:
                found = units.of(words_of(text))
                waiting.append(np.roll(found, 1) * size + found)
                held += len(found)
                if held > PAIRS_AT_ONCE:
                    yield counted()
                    waiting, held = [], 0
        if waiting:
            yield counted()

    partial = texts.select("text").mapInPandas(count, "a int, b int, n long")
    return partial.groupBy("a", "b").agg(F.sum("n").alias("n"))


#: Where a neighbour stands: behind the unit, in front of it, or the unit itself.
AFTER, BEFORE, ITSELF = range(3)


def class_neighbours(pairs: DataFrame, now: np.ndarray, classes: int) -> DataFrame:
    """``unit``, its class ``own``, and ``near``: how often each class stands on
    each side of it.

    An entry of ``near`` holds a count and its place in a table of three sides
    and all classes, as count times the table's size plus place."""
    places = 3 * classes

    def by_class(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros(len(now) * places, np.int64)
        for batch in batches:
            a, b, n = (batch[c].to_numpy(np.int64) for c in ("a", "b", "n"))
            other = a != b
            np.add.at(table, (a * 3 + np.where(other, AFTER, ITSELF)) * classes + now[b], n)
            np.add.at(table, (b[other] * 3 + BEFORE) * classes + now[a[other]], n[other])
        keys = np.flatnonzero(table)
        unit, place = np.divmod(keys, places)
        yield pd.DataFrame({"unit": unit, "own": now[unit], "place": place, "n": table[keys]})

    partial = pairs.mapInPandas(by_class, "unit int, own int, place int, n long")
    counts = partial.groupBy("unit", "own", "place").agg((F.sum("n") * places + F.col("place")).alias("n"))
    return counts.groupBy("unit", "own").agg(F.collect_list("n").alias("near"))


def class_pairs(near: DataFrame, classes: int) -> np.ndarray:
    """``[c, d]``: how often class d follows class c."""
    found = near.select("own", F.explode("near").alias("at")).select(
        "own", (F.col("at") % (3 * classes)).alias("place"), F.floor(F.col("at") / (3 * classes)).alias("n")
    )
    rows = found.groupBy("own", "place").agg(F.sum("n").alias("n")).toPandas()
    sides = np.zeros((classes, 3, classes), np.int64)
    sides.reshape(classes, -1)[rows["own"], rows["place"]] = rows["n"]
    return sides[:, AFTER] + sides[:, ITSELF]


def _n_log_n(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def best_class(own: int, near: np.ndarray, follows: np.ndarray) -> int:
    """The class for one unit, now in class ``own``, that makes the corpus most
    likely.

    ``near[side, c]`` counts class c on each side of the unit.  Of the
    likelihood, only the terms n log n of the class's row, column and totals
    in ``follows`` change."""
    after, before, itself = near[AFTER], near[BEFORE], near[ITSELF].sum()
    rest = follows.astype(float)
    rest[own] -= after
    rest[:, own] -= before
    rest[own, own] -= itself
    d, c = np.flatnonzero(after), np.flatnonzero(before)
    gain = (_n_log_n(rest[:, d] + after[d]) - _n_log_n(rest[:, d])).sum(axis=1)
    gain += (_n_log_n(rest[c] + before[c, None]) - _n_log_n(rest[c])).sum(axis=0)
    # Pairs of the class with itself are in both sums.
    pairs = np.diagonal(rest)
    gain += _n_log_n(pairs + after + before + itself) + _n_log_n(pairs)
    gain -= _n_log_n(pairs + after) + _n_log_n(pairs + before)
    # Wherever the unit goes, its neighbours' classes keep their pairs with it.
    for total, more in ((rest.sum(axis=1) + before, after), (rest.sum(axis=0) + after, before)):
        gain -= _n_log_n(total + more.sum() + itself) - _n_log_n(total)
    best = int(gain.argmax())
    return best if gain[best] > gain[own] + 1e-6 else own


def exchanged_classes(pairs: DataFrame, uses: np.ndarray, classes: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Class of every unit, and how often classes follow each other.

    ``pairs`` counts the units that follow each other, ``uses`` each unit.
    Units start dealt out by frequency.  In each round some of them, half at
    first, move to their best class, all at once, given the classes of the
    round before.  A round after which the corpus is less likely is undone, and
    from then on half as many move."""
    now = np.empty(len(uses), np.int64)
    now[np.argsort(-uses, kind="stable")] = np.arange(len(uses)) % classes
    best, moving = None, 0.5
    for step in range(rounds + 1):
        near = written(class_neighbours(pairs, now, classes), "unit-neighbours")
        follows = class_pairs(near, classes)
        likely = _n_log_n(follows).sum() - sum(_n_log_n(follows.sum(axis=k)).sum() for k in (0, 1))
        if best is None or likely >= best[0]:
            best = likely, now, follows, near
        else:
            moving /= 2
        _, now, follows, near = best
        if step == rounds:
            break

        def moved(batches: Iterator[pd.DataFrame], follows: np.ndarray = follows) -> Iterator[pd.DataFrame]:
            for batch in batches:
                chosen = []
                for own, rows in zip(batch["own"], batch["near"], strict=True):
                    counts = np.zeros(3 * classes, np.int64)
                    n, place = np.divmod(rows, 3 * classes)
                    counts[place] = n
                    chosen.append(best_class(own, counts.reshape(3, classes), follows))
                yield pd.DataFrame({"unit": batch["unit"], "class": chosen})

        some = near.where(F.pmod(F.xxhash64("unit", F.lit(step)), F.lit(1000)) < int(1000 * moving))
        found = some.mapInPandas(moved, "unit int, class int").toPandas()
        now = now.copy()
        now[found["unit"]] = found["class"]
    return now, follows


class ClassModel:
    """Logarithms to base 10 of all probabilities but the counts of the rarest
    words.

    ``uses`` and ``kinds`` count the words of each unit and the different ones
    among them; ``listed`` has the uses of rare words.  A class after another is smoothed by how frequent it is, a
    rare word in its group by one use more for each word and for one unseen
    word."""

    def __init__(
        self,
        units: Units,
        listed: dict[bytes, int],
        uses: np.ndarray,
        kinds: np.ndarray,
        classes: np.ndarray,
        follows: np.ndarray,
    ):
        self.units, self.listed, self.classes = units, listed, classes
        self.tokens, self.vocabulary = int(uses.sum()), int(kinds.sum())
        rare = np.arange(len(uses)) < ENDINGS
        weight = uses + rare
        size = np.bincount(classes, weight, len(follows))
        follow = follows + PRIOR_USES * size / size.sum()
        with np.errstate(divide="ignore"):  # classes without units
            self.after = np.log10(follow / follow.sum(axis=1, keepdims=True))
        self.unit = np.log10(weight / size[classes]) - np.where(rare, np.log10(uses + kinds + 1), 0)
        #: What a use of a frequent word adds to the unigram score; 0 for rare ones.
        self.uses = np.where(rare, 0, np.log10(uses + 1))

    def scores(self, words: list[bytes]) -> tuple[int, float, float, list[bytes]]:
        """Uses of words whose counts are at hand, unigram and class scores, both
        without the counts of all other words, and these words."""
        found = self.units.of(words)
        classes = self.classes[found]
        rare = [words[k] for k in np.flatnonzero(found < ENDINGS).tolist()]
        listed = np.log10(np.array([self.listed[w] for w in rare if w in self.listed], float) + 1).sum()
        rest = [w for w in rare if w not in self.listed]
        base = self.uses[found].sum() - len(words) * math.log10(self.tokens + self.vocabulary + 1)
        score = self.after[np.roll(classes, 1), classes].sum() + self.unit[found].sum()
        return len(words) - len(rest), base + listed, score + listed, rest


def fit_class_model(
    texts: DataFrame, classes: int = CLASSES, rounds: int = ROUNDS, least_share: float = LEAST_SHARE
) -> tuple[ClassModel, DataFrame]:
    """Learn from all of the column ``text``: the model, and the table of all
    words (``word``, ``uses``) that it needs for rare ones."""
    words = written(word_counts(texts), "word-counts")
    total = words.agg(F.coalesce(F.sum("uses"), F.lit(0)).alias("n")).first()["n"]
    is_frequent = F.col("uses") >= max(1, least_share * total)
    listed = words.where(F.col("uses") >= max(1, LISTED_SHARE * total)).orderBy(F.desc("uses"), "word").toPandas()
    apart = listed["uses"] >= least_share * total
    frequent, listed = listed[apart], listed[~apart]
    units = Units([bytes(w) for w in frequent["word"]])
    ending = F.pmod(F.crc32(F.substring("word", -ENDING_BYTES, ENDING_BYTES)), F.lit(ENDINGS)).alias("unit")
    rare = words.where(~is_frequent).groupBy(ending).agg(F.sum("uses").alias("uses"), F.count("*").alias("kinds")).toPandas()
    uses, kinds = np.zeros(len(units), np.int64), np.ones(len(units), np.int64)
    uses[ENDINGS:], kinds[:ENDINGS] = frequent["uses"], 0
    uses[rare["unit"]], kinds[rare["unit"]] = rare["uses"], rare["kinds"]
    pairs = written(neighbour_counts(texts, units), "word-pairs")
    counts = dict(zip(map(bytes, listed["word"]), listed["uses"], strict=True))
    return ClassModel(units, counts, uses, kinds, *exchanged_classes(pairs, uses, classes, rounds)), words


def score_texts(docs: DataFrame, model: ClassModel, words: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known`` (tokens that the training texts
    hold), ``base_score`` and ``score`` of every row of ``docs``.

    Tokens are the words between ASCII white space, A-Z lowered, and the end of
    the text.  ``score`` is the model's log10 probability of the text,
    ``base_score`` that of single words smoothed by one use.  Divided by
    ``-n_tokens`` they are the logarithm of the perplexity.

    A null text is an empty one, with just its end.  Repeated rows get a row
    each.  Whole texts are scored whatever their length; other columns are
    ignored; an empty table gives an empty one.
    """

    @text_udf("n_tokens long, n_known long, base double, score double, rare array<binary>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                found = words_of(text)
                rows.append((len(found), *model.scores(found)))
            yield pd.DataFrame(rows, columns=["n_tokens", "n_known", "base", "score", "rare"])

    scored = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), score("text").alias("s"))
    scored = written(scored.select("doc_id", "row", "s.*"), "frequent-word-scores")
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(words, "word")
        .groupBy("row")
        .agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("uses") + 1)).alias("more"))
    )
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("base") + more).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the seventh of documents that the model doesn't learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 == 2


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of every document, by a model of those not held out."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model, words = fit_class_model(docs.where(~held_out()))
    return score_texts(docs, model, words).select(
        "doc_id",
        held_out().alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
