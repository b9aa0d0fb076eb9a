"""What messages add: candidates who were messaged against those held out at
random.

``candidates`` have one row per person eligible for a batch, with ``held_out``
true for those who got no message, false for those who did, null if that
wasn't recorded.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.config import Policy
from ebbtide.functions import columns as C
from ebbtide.operators.sequencing import number_rows

#: Two-sided 95% bound of a normal distribution.
NORMAL_95 = 1.96


def with_outcome(candidates: DataFrame, orders: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """``candidates`` with ``converted``: an eligible order with their email or
    their name was placed from the batch date to the end of its window.

    Each order names the batch dates whose windows it falls in, so both matches
    are equi-joins with one row per key and date, and a busy key multiplies
    nothing.  Null keys never match."""
    days = F.sequence(F.lit(0), F.lit(policy.attribution_days))

    def bought(key: str) -> DataFrame:
        return (
            orders.where(F.col(key).isNotNull())
            .select(F.col(key).alias(f"_{key}"), F.explode(days).alias("_lag"), "order_date")
            .select(f"_{key}", F.date_sub("order_date", F.col("_lag")).alias(f"_{key}_date"))
            .distinct()
        )

    rows = candidates
    for key, source in (("email_key", "email"), ("name_key", "full_name")):
        same = (C.match_key(source) == F.col(f"_{key}")) & (F.col("batch_date") == F.col(f"_{key}_date"))
        rows = rows.join(bought(key), same, "left")
    found = F.col("_email_key").isNotNull() | F.col("_name_key").isNotNull()
    return rows.select(*[F.col(c) for c in candidates.columns if c != "converted"], found.alias("converted"))


def incremental_lift(outcomes: DataFrame) -> DataFrame:
    """Conversion of messaged and held-out candidates, their difference in
    percentage points with 95% bounds, and the conversions it stands for:
    overall, per tier and per value band.

    ``outcomes`` come from ``with_outcome``.  The overall row is there even
    without candidates; a figure that needs the rate of an empty group is null."""
    known = outcomes.where(F.col("held_out").isNotNull())
    held, converted = F.col("held_out"), F.col("converted")
    counts = [
        F.count_if(~held).alias("sent"),
        F.count_if(~held & converted).alias("sent_converted"),
        F.count_if(held).alias("held_out"),
        F.count_if(held & converted).alias("held_out_converted"),
    ]
    parts = F.explode(
        F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("segment")) for c in ("tier", "value_band")])
    )
    per_segment = (
        known.select("held_out", "converted", parts.alias("part"))
        .select("held_out", "converted", "part.*")
        .where("segment IS NOT NULL")
        .groupBy("dimension", "segment")
        .agg(*counts)
    )
    overall = known.agg(*counts).select(F.lit("all").alias("dimension"), F.lit("all").alias("segment"), "*")
    p, q = F.col("sent_cvr") / 100, F.col("held_out_cvr") / 100
    spread = NORMAL_95 * 100 * F.sqrt(F.try_divide(p * (1 - p), "sent") + F.try_divide(q * (1 - q), "held_out"))
    return (
        overall.unionByName(per_segment)
        .withColumn("sent_cvr", C.percent("sent_converted", "sent"))
        .withColumn("held_out_cvr", C.percent("held_out_converted", "held_out"))
        .withColumn("lift", F.col("sent_cvr") - F.col("held_out_cvr"))
        .withColumn("lift_low", F.col("lift") - spread)
        .withColumn("lift_high", F.col("lift") + spread)
        .withColumn("extra_conversions", F.col("lift") / 100 * F.col("sent"))
    )


CATEGORIES, COUNTS = ("tier", "value_band"), ("event_count", "key_events", "sessions")


def _features(rows: DataFrame) -> DataFrame:
    """Categories with a value for null, counts with -1 for null."""
    for c in CATEGORIES:
        rows = rows.withColumn(f"_{c}", F.coalesce(c, F.lit("")))
    for c in COUNTS:
        rows = rows.withColumn(f"_{c}", F.coalesce(F.col(c).cast("double"), F.lit(-1.0)))
    return rows


def fit_uplift(outcomes: DataFrame, trees: int = 50, depth: int = 4, least_share: float = 0.02, seed: int = 7) -> PipelineModel | None:
    """Learn how much a message raises the chance to convert, from what was
    known before it.

    With t = 1 for messaged candidates, e their share and m the overall
    conversion rate, a weighted regression of (y - m) / (t - e) with weights
    (t - e)^2 estimates the effect of the message itself; what would have been
    bought anyway cancels out, as nobody chose who was held out.  A leaf of a
    tree holds at least ``least_share`` of the weight.  Returns None unless both
    groups are there."""
    known = outcomes.where(F.col("held_out").isNotNull())
    treated, converted = (~F.col("held_out")).cast("double"), F.col("converted").cast("double")
    shares = known.agg(F.avg(treated).alias("e"), F.avg(converted).alias("m")).first()
    if shares["e"] is None or not 0 < shares["e"] < 1:
        return None
    away = treated - F.lit(shares["e"])
    rows = _features(known).withColumn("_effect", (converted - F.lit(shares["m"])) / away).withColumn("_weight", away * away)
    indexers = [
        StringIndexer(inputCol=f"_{c}", outputCol=f"_{c}_index", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in CATEGORIES
    ]
    columns = [f"_{c}_index" for c in CATEGORIES] + [f"_{c}" for c in COUNTS]
    forest = RandomForestRegressor(
        featuresCol="_features", labelCol="_effect", weightCol="_weight", predictionCol="_uplift",
        numTrees=trees, maxDepth=depth, minWeightFractionPerNode=least_share, featureSubsetStrategy="all", seed=seed,
    )
    return Pipeline(stages=[*indexers, VectorAssembler(inputCols=columns, outputCol="_features"), forest]).fit(rows)


def predict_uplift(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """``rows`` with ``uplift``, from -1 to 1; 0 where nothing could be learnt."""
    if model is None:
        return rows.withColumn("uplift", F.lit(0.0))
    found = model.transform(_features(rows))
    return found.select(*[F.col(c) for c in rows.columns], F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "_uplift")).alias("uplift"))


def with_decile(rows: DataFrame, by: Column, tie: str) -> DataFrame:
    """``rows`` with ``decile``, 1 for the highest ``by``; sizes differ by one at
    most.  Ranked across partitions, never in one task."""
    ranked = number_rows(rows, [by.desc(), F.col(tie).asc()], "_position")
    n = ranked.count()
    return ranked.withColumn("decile", F.floor((F.col("_position") - 1) * 10 / max(n, 1)).cast("int") + 1).drop("_position")


def decile_rates(scored: DataFrame) -> DataFrame:
    """Conversion rates of messaged and held-out candidates per decile."""
    held = F.col("held_out")
    return scored.groupBy("decile").agg(
        F.count_if(~held).alias("sent"),
        F.count_if(held).alias("held_out"),
        C.percent(F.count_if(~held & F.col("converted")), F.count_if(~held)).alias("sent_cvr"),
        C.percent(F.count_if(held & F.col("converted")), F.count_if(held)).alias("held_out_cvr"),
    )


def split_by_date(rows: DataFrame, learn_until: date, score_from: date) -> tuple[DataFrame, DataFrame]:
    """Candidates to learn from, and later ones to score."""
    return rows.where(F.col("batch_date") <= F.lit(learn_until)), rows.where(F.col("batch_date") >= F.lit(score_from))
