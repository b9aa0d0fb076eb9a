"""Near-duplicate texts by an LSH forest.

Each text is a set of word shingles with a MinHash signature.  Several orders
of the signature's hashes give several sorted forests; texts that share a long
long enough prefix in one of them are neighbours and are compared on their full
sets.  How long a prefix must be adapts to how crowded its region is.  Texts of
crowded regions that are still in different groups then meet by their rarest
shingles, which misses no similar pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm.links import connected_groups
from ebbtide.llm.tables import read_table, text_udf, written

SIMILAR_PERCENT = 80
SHINGLE_WORDS = 2
#: Hashes in a signature, and orders in which they are sorted.
HASHES, ORDERS = 120, 24
#: Shared prefixes at which regions are formed, shortest first.
DEPTHS = (5, 10, 20, 40)
#: In a region of up to so many texts all are compared; a larger one is also
#: divided at the next depth.
CROWDED = 32
#: Texts of a common shingle that one task pairs with all others that have it.
BLOCK_TEXTS = 1024
#: Shingles before a text's own one that tell whether a pair was listed already.
LISTED_BEFORE = 4

_rng = np.random.default_rng(20240229)
_odd = lambda *shape: _rng.integers(0, 1 << 63, shape, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_CODES, HASH_FACTORS = _odd(256), _odd(HASHES)
POSITION, FIRST, SECOND, MIX = _odd(4)
#: Row t lists the hashes of the signature in the order of tree t.
TREE_ORDER = (np.arange(ORDERS)[:, None] * (HASHES // ORDERS) + np.arange(DEPTHS[-1])) % HASHES
PREFIX_ENDS = np.array(DEPTHS) - 1
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * MIX
    return h ^ (h >> np.uint64(29))


def shingle_set(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of ``text``.

    Words are runs of characters other than ASCII white space, A-Z lowered.
    With fewer words than a shingle the whole sequence is the only one."""
    codes = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    space = np.ones(len(codes) + 2, bool)
    space[1:-1] = IS_SPACE[codes]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), POSITION, np.uint64))
    words = _mixed(np.add.reduceat(BYTE_CODES[codes[~space[1:-1]]] * powers[place], first))
    n = min(shingle_words, len(words))
    shingles = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        shingles = _mixed(shingles * FIRST + words[k : len(words) - n + 1 + k] + SECOND)
    return np.unique(shingles)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest of the shingles' values under each hash, as 32 bits."""
    lowest = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        np.minimum(lowest, (shingles[at : at + 2048, None] * HASH_FACTORS).min(axis=0), out=lowest)
    return (lowest >> np.uint64(32)).astype("<u4")


def _described(shingle_words: int):
    @text_udf("n_shingles long, set_key binary, sketch array<long>, prefixes array<long>")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                found = shingle_set(text, shingle_words)
                if not len(found):
                    rows.append((0, None, None, None))
                    continue
                mins = signature(found)
                ordered = _mixed((mins[TREE_ORDER] + np.uint64(1)) * HASH_FACTORS[: DEPTHS[-1]])
                prefixes = np.cumsum(ordered, axis=1)[:, PREFIX_ENDS].astype(np.int64).T.ravel()
                bits = np.packbits(np.append(mins & np.uint32(1), np.zeros(-HASHES % 128, np.uint32)).astype(bool))
                whole = np.array([np.add.reduce(found * FIRST ^ found >> np.uint64(7)), np.add.reduce(_mixed(found))])
                rows.append((len(found), whole.tobytes(), bits.view(np.int64), prefixes))
            yield pd.DataFrame(rows, columns=["n_shingles", "set_key", "sketch", "prefixes"])

    return describe


def regions(texts: DataFrame) -> DataFrame:
    """The texts that share a region of the forest with others: ``region``, how
    many texts it has (``n``), and ``id``, ``n_shingles`` and ``sketch`` of each.

    ``texts`` has ``id``, ``n_shingles``, ``sketch`` and ``prefixes`` (for one
    depth after the other, a key in each order).  Only a count per region is
    needed to find the texts that are not alone.  A region of more than
    ``CROWDED`` texts, which may hold a third of all, is also divided at the next
    depth."""
    about = texts.select("id", "n_shingles", "sketch")
    inside, found = None, None
    for level in range(len(DEPTHS)):
        keys = F.slice("prefixes", level * ORDERS + 1, ORDERS)
        rows = texts.select("id", F.posexplode(keys).alias("tree", "key"))
        if inside is not None:
            rows = rows.join(inside, ["id", "tree"], "left_semi")
        rows = rows.select("id", "tree", F.xxhash64(F.lit(level), "tree", "key").alias("region"))
        shared = rows.groupBy("region").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        # Texts alone in their region leave the forest here.
        rows = written(rows.join(shared, "region").join(about, "id"), "forest")
        found = rows if found is None else found.unionByName(rows)
        inside = rows.where(F.col("n") > CROWDED).select("id", "tree")
        if inside.isEmpty():
            break
    return found.drop("tree")


def leading_neighbours(forest: DataFrame, percent: int) -> DataFrame:
    """One pair ``a``, ``b`` for each text ``b`` that may be similar to the leader
    ``a`` of a region it is in.

    Leaders come first in one order of all texts, so that the members of a group
    mostly choose the same one: the text with the most neighbours in all its
    regions.  Of many copies of a text, each with its own changes, that is the one
    nearest to all others, and similar to copies that aren't similar to each other."""
    neighbours = forest.groupBy("id").agg((-F.sum("n")).alias("fewer"))
    rank = F.struct("fewer", F.xxhash64("id").alias("hash"))
    first = (
        forest.join(neighbours, "id")
        .groupBy("region")
        .agg(F.min(F.struct(rank.alias("rank"), "id", "n_shingles", "sketch")).alias("a"))
    )
    led = forest.select("region", F.struct("id", "n_shingles", "sketch").alias("b")).join(first, "region")
    likely = led.where(F.col("a.id") != F.col("b.id")).where(may_be_similar(F.col("a"), F.col("b"), percent))
    return likely.groupBy("b.id").agg(F.min(F.struct("a.rank", "a.id"))["id"].alias("a")).select("a", F.col("id").alias("b"))


def neighbours_apart(forest: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` of ids that share a region of up to ``CROWDED``
    texts, may be similar, and are in different groups."""
    rows = in_groups(forest.where(F.col("n") <= CROWDED), groups)
    listed = (
        rows.groupBy("region")
        .agg(F.collect_list(F.struct("id", "n_shingles", "sketch", "group")).alias("all"), F.min("group").alias("low"), F.max("group").alias("high"))
        .where("low < high")
    )
    pairs = listed.select("all", F.explode("all").alias("a")).select("a", F.explode("all").alias("b"))
    likely = pairs.where("a.id < b.id AND a.group <> b.group").where(may_be_similar(F.col("a"), F.col("b"), percent))
    return likely.select("a.id", F.col("b.id").alias("b")).withColumnRenamed("id", "a").distinct()


def in_groups(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """``texts`` with the ``group`` of each ``id``, its own id if it has none."""
    return texts.join(groups, "id", "left").withColumn("group", F.coalesce("component_id", "id")).drop("component_id")


def unsettled_texts(forest: DataFrame, groups: DataFrame) -> DataFrame:
    """Ids in crowded regions of the shortest prefix whose texts are not all in
    one group.  Deeper regions lie inside them."""
    crowds = in_groups(forest.where(F.col("n") > CROWDED).select("region", "id"), groups)
    spread = crowds.groupBy("region").agg(F.min("group").alias("low"), F.max("group").alias("high"))
    return crowds.join(spread.where("low < high").select("region"), "region", "left_semi").select("id").distinct()


def rarest_shingles(texts: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Of each text the shingles of which a similar text must have one.

    With the shingles of all texts in one order, the rarest first, the first
    one that two similar texts share is at a ``place`` (from 0) that leaves
    ``percent`` of the set.  ``texts`` has ``id`` and ``text``; shingles that
    only one text has are counted in the places but not returned.  ``before``
    has the last few shingles returned ahead of each."""

    @text_udf("array<long>")
    def shingles(column: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, shingle_words).astype(np.int64) for t in column], dtype=object)

    sets = texts.select("id", shingles("text").alias("all"))
    rows = written(sets.select("id", F.size("all").alias("size"), F.explode("all").alias("shingle")), "shingle-rows")
    common = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ordered = (
        rows.join(common, "shingle")
        .groupBy("id", "size")
        .agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("common"))
        .withColumn("alone", F.col("size") - F.size("common"))
    )
    # As many places as leave ``percent`` of the set, rounded down, and one more.
    places = F.floor(F.col("size") * (100 - percent) / 100).cast("int") + 1
    first = F.slice("common", F.lit(1), F.greatest(places - F.col("alone"), F.lit(0)))
    before = F.slice(
        "first.shingle", F.greatest(F.col("at") - LISTED_BEFORE, F.lit(0)) + 1, F.least("at", F.lit(LISTED_BEFORE))
    )
    return (
        ordered.select("id", "size", "alone", first.alias("first"))
        .select("*", F.posexplode("first").alias("at", "s"))
        .select(
            "id", "size", (F.col("alone") + F.col("at")).alias("place"), F.col("s.shingle").alias("shingle"), before.alias("before")
        )
    )


def pairs_apart(texts: DataFrame, groups: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` of ids in different groups, with every
    similar one among them.

    A shingle whose texts are all in one group has no such pair.  Of another,
    the texts outside its largest group are dealt into blocks, and each block
    meets all texts of the shingle in a task of its own.  Two texts that share a
    shingle just before this one were listed there, as more of both was left."""
    rows = written(in_groups(rarest_shingles(texts, percent, shingle_words), groups), "rarest-shingles")
    spread = (
        rows.groupBy("shingle", "group")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("shingle")
        .agg(F.max(F.struct("n", "group")).alias("largest"), F.sum("n").alias("n"))
        .where("n > largest.n")
        .select(
            "shingle",
            F.col("largest.group").alias("largest"),
            F.ceil((F.col("n") - F.col("largest.n")) / BLOCK_TEXTS).cast("int").alias("blocks"),
        )
    )
    rows = rows.join(spread, "shingle")
    text = F.struct("id", "size", "place", "group", "before").alias
    outside = rows.where("group <> largest").select(
        "shingle", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), text("a")
    )
    everyone = rows.select(
        "shingle", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), text("b"), "largest"
    )
    # What is left of both sets from the first shared shingle on bounds what they share.
    most = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    return (
        outside.join(everyone, ["shingle", "block"])
        .where("a.group <> b.group AND (b.group = largest OR a.id < b.id)")
        .where((100 + percent) * most >= percent * (F.col("a.size") + F.col("b.size")))
        .where(~F.arrays_overlap("a.before", "b.before"))
        .select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b"))
        .distinct()
    )


def may_be_similar(a: Column, b: Column, percent: int) -> Column:
    """Whether the sizes of two texts allow the similarity and their sketches,
    one bit of each hash of the signature, agree to within six standard
    deviations of it."""
    share = percent / 100
    differ = (1 - share) / 2
    most = int(HASHES * differ + 6 * (HASHES * differ * (1 - differ)) ** 0.5)
    bits = lambda k: F.bit_count(a["sketch"][k].bitwiseXOR(b["sketch"][k]))
    sizes = 100 * F.least(a["n_shingles"], b["n_shingles"]) >= percent * F.greatest(a["n_shingles"], b["n_shingles"])
    return sizes & (bits(0) + bits(1) <= most)


def confirmed_pairs(pairs: DataFrame, docs: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough.  ``docs`` has ``id``
    and ``text``."""

    @text_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        sets: dict[str, np.ndarray] = {}
        answers = []
        for left, right in zip(a, b, strict=True):
            x, y = (sets[t] if t in sets else sets.setdefault(t, shingle_set(t, shingle_words)) for t in (left, right))
            if len(sets) > 256:
                sets.clear()
            both = len(np.intersect1d(x, y, assume_unique=True))
            answers.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(answers, dtype=bool)

    side = lambda s: docs.select(F.col("id").alias(s), F.col("text").alias(f"text_{s}"))
    # Ids grow with the corpus, so these joins never send them to every task.
    found = pairs.join(side("a").hint("merge"), "a").join(side("b").hint("merge"), "b")
    return found.where(similar("text_a", "text_b")).select("a", "b")


def texts_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """``id`` and ``text`` of the documents that ``ids`` names, stored."""
    own = docs.select(F.col("doc_id").alias("id"), "text")
    return written(own.join(ids.select("id").distinct().hint("merge"), "id", "left_semi"), "near-texts")


def near_duplicate_groups(
    docs: DataFrame, percent: int = SIMILAR_PERCENT, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Group texts that are linked by near-duplicates.

    ``docs`` has ``doc_id`` (unique, not null) and ``text``.  Two texts are
    linked when 100 times the shingles they share is at least ``percent``
    times all their shingles.  Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest id reachable by links, itself included) and
    ``kept`` (it is that id).  A null or blank text has no shingles and no
    links.

    Texts with equal sets are one text from the start, however many there
    are.  Each text is first confirmed against one neighbour, a leader; other
    neighbours are compared only where that left two groups apart, and last the
    texts of crowded regions that are in different groups.
    """
    described = written(
        docs.select("doc_id", _described(shingle_words)("text").alias("d")).select("doc_id", "d.*"), "shingles"
    )
    classes = described.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("id"))
    classes = written(classes, "equal-sets")
    texts = written(
        described.join(classes.select(F.col("id").alias("doc_id")), "doc_id")
        .withColumnRenamed("doc_id", "id")
        .drop("set_key"),
        "distinct-texts",
    )
    forest = regions(texts)
    near = written(leading_neighbours(forest, percent), "near")
    both = near.select(F.col("a").alias("id")).unionByName(near.select(F.col("b").alias("id")))
    links = written(confirmed_pairs(near, texts_of(both, docs), percent, shingle_words), "confirmed")
    groups = connected_groups(links)

    apart = written(neighbours_apart(forest, groups, percent).join(near, ["a", "b"], "left_anti"), "near")
    both = apart.select(F.col("a").alias("id")).unionByName(apart.select(F.col("b").alias("id")))
    unsettled = written(unsettled_texts(forest, groups), "unsettled")
    bodies = texts_of(both.unionByName(unsettled), docs)
    more = written(confirmed_pairs(apart, bodies, percent, shingle_words), "confirmed")
    if not more.isEmpty():
        links = links.unionByName(more)
        groups = connected_groups(links)

    unsettled = written(unsettled_texts(forest, groups), "unsettled")
    if not unsettled.isEmpty():
        crowd = bodies.join(unsettled, "id", "left_semi")
        found = written(pairs_apart(crowd, groups, percent, shingle_words), "apart")
        more = written(confirmed_pairs(found, bodies, percent, shingle_words), "confirmed")
        if not more.isEmpty():
            groups = connected_groups(links.unionByName(more))

    of_class = classes.join(groups, "id", "left").select("set_key", F.coalesce("component_id", "id").alias("component_id"))
    return (
        described.join(of_class, "set_key", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", (F.col("component_id") == F.col("doc_id")).alias("kept"))
    )


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each group does."""
    kept = near_duplicate_groups(docs.select("doc_id", "text"), **options).where("kept")
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, source_dir, "documents").select("doc_id", "text"))
