"""Mixing sources to target weights.

Every source gets a budget of words; its documents are put in a random but
repeatable order and taken from the front until the budget is spent, starting
again from the front when the source is smaller than its budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.llm.tables import read_table, row_blocks, written

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

MIX_WEIGHTS = (5.0, 2.0, 1.0)
MIX_SHARE = 1.5
MAX_EPOCHS = 2.0
ROWS_PER_BLOCK = 20_000


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = MIX_WEIGHTS,
    share: float = MIX_SHARE,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """Word budget of every source.

    ``sizes`` has one row per source: ``source``, ``source_size``.  Sources in
    code-point order (null last) weigh ``weights`` in turn and share ``share``
    times the words of all sources by weight.  No source gets more than
    ``max_epochs`` times its own words; what it can't use goes to the others
    by weight.  Sorted by how soon a source is full, the full ones are a
    prefix, so running sums over the sources give the answer at once.  The
    windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    capped = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(max_epochs)))
    fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (total - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    open_level = capped.withColumn("level", level).withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    # The first source that isn't full sets the level of all that follow it;
    # levels worked out for later ones are lower.
    shared = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return open_level.withColumn("shared", shared).select(
        "source",
        "source_size",
        F.when(F.col("full") | F.col("shared").isNull(), F.col("most"))
        .otherwise(F.col("shared") * F.col("weight"))
        .alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = MIX_WEIGHTS,
    share: float = MIX_SHARE,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 17,
) -> DataFrame:
    """What the mix takes of every document.

    ``docs`` needs ``doc_id``, ``source`` and ``text``.  Returns ``doc_id``,
    ``size`` (its words, 0 for a null text), ``source_size``, ``target``,
    ``taken`` (words the mix takes, repeats counted) and ``copies`` (how often
    the document enters the mix; the last copy is the one cut by the budget).

    Documents of a source are ordered by a hash of their id and text length.
    The hash range is divided into equal blocks, so prefix sums need only the
    words per (source, block) and the rows of one block: a source with a third
    of all rows spreads over as many tasks as it has blocks.  Repeated rows
    are taken as separate documents; a null source is a source of its own; an
    empty table gives an empty result.
    """
    placed = _placed(docs, weights, share, max_epochs, seed)
    return placed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("epochs") * F.col("size") + F.col("last")).alias("taken"),
        (F.when(F.col("size") > 0, F.col("epochs")).otherwise(0) + (F.col("last") > 0).cast("long")).cast("int").alias("copies"),
    )


def _key(doc_id: Column, seed: int) -> Column:
    """Place of a document in the order of its source: 62 bits, so that blocks
    are plain ranges of the key."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 2)


def _placed(docs: DataFrame, weights: Sequence[float], share: float, max_epochs: float, seed: int) -> DataFrame:
    """Every document's ``key`` and ``size`` with its source's ``epochs`` (whole
    rounds) and ``last``, the words taken of it in the round that is cut."""
    sized = written(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            _key(F.col("doc_id"), seed).alias("key"),
        ),
        "mix-sizes",
    )
    width = (1 << 62) // row_blocks(sized.count(), ROWS_PER_BLOCK) + 1
    blocked = sized.withColumn("block", F.expr(f"key div {width}L"))
    blocks = blocked.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(blocks.groupBy("source").agg(F.sum("block_size").alias("source_size")), weights, share, max_epochs)
    starts = (
        blocks.withColumn("block_start", F.coalesce(F.sum("block_size").over(earlier), F.lit(0)))
        .alias("b")
        .join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
        .select(F.col("b.source").alias("s"), F.col("block").alias("k"), "block_start", "source_size", "target")
    )
    inside = (
        Window.partitionBy("source", "block").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = blocked.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("k"))
    )
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    left_over = budget - epochs * F.col("source_size") - F.col("block_start") - F.col("inside")
    last = F.greatest(F.lit(0).cast("long"), F.least(F.col("size"), left_over))
    return placed.select(
        "doc_id", "source", "key", "size", "source_size", "target", epochs.alias("epochs"), last.alias("last")
    )


def mixed_documents(
    docs: DataFrame,
    weights: Sequence[float] = MIX_WEIGHTS,
    share: float = MIX_SHARE,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 17,
) -> DataFrame:
    """The rows of ``docs`` that the mix takes, repeated as often as it takes
    them, with whatever columns they have.  The document at a source's budget is
    kept whole.  ``doc_id`` must be unique and not null for each document.

    A source's documents are taken in the order of their keys, so its number of
    whole rounds and the last key of the round that is cut decide about each of
    them in place, and no text is moved."""
    placed = _placed(docs, weights, share, max_epochs, seed)
    cuts = placed.groupBy("source").agg(
        F.max("epochs").alias("epochs"), F.max(F.when(F.col("last") > 0, F.struct("key", "doc_id"))).alias("cut")
    )
    rows = docs.select(F.struct("*").alias("row"))
    own = F.struct(_key(F.col("row.doc_id"), seed).alias("key"), F.col("row.doc_id").alias("doc_id"))
    copies = F.col("epochs") + F.coalesce(own <= F.col("cut"), F.lit(False)).cast("long")
    return (
        rows.where(F.col("row.text").rlike(WORD))
        .join(cuts, F.col("row.source").eqNullSafe(F.col("source")))
        .where(copies > 0)
        .select("row", F.explode(F.sequence(F.lit(1).cast("long"), copies)))
        .select("row.*")
    )


def mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the mix of all sources takes of every document."""
    return mix_sources(read_table(spark, source_dir, "documents")).drop("copies")
