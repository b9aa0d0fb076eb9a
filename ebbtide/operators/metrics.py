"""Campaign report figures from sends and conversions.

Everything is a grouped aggregate with map-side partial aggregation.  Where a
figure needs an overall total next to each group, the total is computed as
its own aggregate and joined on a real key (the dimension name), never by a
cross join.  The few unpartitioned windows run over already-aggregated rows
of a fixed, tiny size (four lag days, the partitions of a sort).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.config import Policy
from ebbtide.functions import columns as C
from ebbtide.operators.sequencing import number_rows

MONEY = C.MONEY


def _money_sum(col: str) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY)


def batch_summary(anchors: DataFrame, conversions: DataFrame) -> DataFrame:
    """Per batch and in total: sent, converted (orders), converted recipients
    (sends with a conversion), CVRs in percent and revenue.  The total row is
    a global aggregate, so it exists (all zeros) even for an empty ledger."""
    per_send = conversions.groupBy("batch_id", "seq").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_amount").alias("revenue")
    )
    per_batch_conv = per_send.groupBy("batch_id").agg(
        F.sum("orders").alias("converted"),
        F.count(F.lit(1)).alias("converted_recipients"),
        F.sum("revenue").alias("revenue"),
    )
    batches = anchors.join(per_batch_conv, "batch_id", "left").select(
        "batch_id",
        F.lit(False).alias("is_total"),
        F.col("anchor_date").alias("send_date"),
        F.col("sent").cast("bigint").alias("sent"),
        F.coalesce("converted", F.lit(0)).cast("bigint").alias("converted"),
        F.coalesce("converted_recipients", F.lit(0)).cast("bigint").alias("converted_recipients"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
    )
    total = batches.agg(
        F.coalesce(F.sum("sent"), F.lit(0)).cast("bigint").alias("sent"),
        F.coalesce(F.sum("converted"), F.lit(0)).cast("bigint").alias("converted"),
        F.coalesce(F.sum("converted_recipients"), F.lit(0)).cast("bigint").alias("converted_recipients"),
        _money_sum("revenue").alias("revenue"),
    ).select(
        F.lit(None).cast("string").alias("batch_id"),
        F.lit(True).alias("is_total"),
        F.lit(None).cast("date").alias("send_date"),
        "sent",
        "converted",
        "converted_recipients",
        "revenue",
    )
    rows = batches.unionByName(total)
    return rows.select(
        "batch_id",
        "is_total",
        "send_date",
        "sent",
        "converted",
        "converted_recipients",
        F.coalesce(C.percent("converted", "sent"), F.lit(0.0)).alias("cvr"),
        F.coalesce(C.percent("converted_recipients", "sent"), F.lit(0.0)).alias("recipient_cvr"),
        "revenue",
    )


def campaign_kpis(summary: DataFrame) -> DataFrame:
    """One row of headline figures from the summary's total row."""
    return summary.where(F.col("is_total")).select(
        "sent",
        "converted",
        "converted_recipients",
        "revenue",
        "cvr",
        F.try_divide(F.col("revenue").cast("double"), F.col("converted").cast("double")).alias("revenue_per_conversion"),
        F.try_divide(F.col("revenue").cast("double"), F.col("sent").cast("double")).alias("revenue_per_send"),
    )


def conversions_by_tier(conversions: DataFrame) -> DataFrame:
    """Per non-null tier: conversions (rows with a name), revenue and mean
    order value over all the tier's rows."""
    return (
        conversions.where(F.col("tier").isNotNull())
        .groupBy("tier")
        .agg(
            F.count("full_name").alias("conversions"),
            _money_sum("order_amount").alias("revenue"),
            F.avg(F.col("order_amount").cast("double")).alias("avg_order"),
        )
        .select("tier", F.col("conversions").cast("bigint"), "revenue", "avg_order")
    )


def conversions_by_value(conversions: DataFrame) -> DataFrame:
    """Per non-null value band: conversions (rows with a name) and revenue."""
    return (
        conversions.where(F.col("value_band").isNotNull())
        .groupBy("value_band")
        .agg(F.count("full_name").alias("conversions"), _money_sum("order_amount").alias("revenue"))
        .select("value_band", F.col("conversions").cast("bigint"), "revenue")
    )


def segment_cvr_lift(outcomes: DataFrame) -> DataFrame:
    """Recipient CVR per tier and per value band, and its lift over the
    overall CVR.  Each send is counted once per dimension; the overall
    figure per dimension sums every segment, null ones included, so it equals
    the all-sends figure and is joined back on the dimension name."""
    tagged = outcomes.select(
        F.explode(
            F.array(
                F.struct(F.lit("tier").alias("dimension"), F.col("tier").alias("segment")),
                F.struct(F.lit("value_band").alias("dimension"), F.col("value_band").alias("segment")),
            )
        ).alias("d"),
        F.col("converted").cast("int").alias("conv"),
    ).select("d.dimension", "d.segment", "conv")
    segments = tagged.groupBy("dimension", "segment").agg(
        F.count(F.lit(1)).alias("sent"), F.sum("conv").alias("converted")
    )
    overall = segments.groupBy("dimension").agg(
        C.percent(F.sum("converted"), F.sum("sent")).alias("overall_cvr")
    )
    cvr = C.percent("converted", "sent")
    return (
        segments.where(F.col("segment").isNotNull())
        .join(overall, "dimension", "left")
        .select(
            "dimension",
            "segment",
            F.col("sent").cast("bigint"),
            F.col("converted").cast("bigint"),
            cvr.alias("cvr"),
            F.when(F.col("overall_cvr") != 0, F.try_divide(cvr, F.col("overall_cvr"))).alias("lift"),
        )
    )


def conversion_lag(conversions: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Conversions and revenue per day of lag 0..window, every day present;
    share of all conversions, null when there are none.  The share's total
    is a window over the (window + 1) day rows, a size fixed by the policy."""
    days = conversions.sparkSession.range(0, policy.attribution_days + 1).select(
        F.col("id").cast("int").alias("days_to_convert")
    )
    per_day = conversions.groupBy("days_to_convert").agg(
        F.count(F.lit(1)).alias("conversions"), F.sum("order_amount").alias("revenue")
    )
    counted = F.coalesce("conversions", F.lit(0))
    total = F.sum(counted).over(Window.partitionBy())
    return days.join(per_day, "days_to_convert", "left").select(
        "days_to_convert",
        counted.cast("bigint").alias("conversions"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
        F.when(total > 0, counted.cast("double") / total).alias("share"),
    )


def revenue_concentration(by_value: DataFrame) -> DataFrame:
    """Each band's share of attributed revenue, its rank (revenue desc, band
    asc) and the cumulative share of bands ranked at or above it.  The input
    has one row per value band, so the ordered window runs over a handful of
    aggregated rows."""
    ordered = Window.orderBy(F.col("revenue").desc(), F.col("value_band").asc())
    total = F.sum(F.col("revenue").cast("double")).over(Window.partitionBy())
    running = F.sum(F.col("revenue").cast("double")).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    return by_value.select(
        "value_band",
        "revenue",
        F.when(total != 0, F.col("revenue").cast("double") / total).alias("share"),
        F.row_number().over(ordered).cast("int").alias("rank"),
        F.when(total != 0, running / total).alias("cumulative_share"),
    )


def non_converter_profile(non_converters: DataFrame) -> DataFrame:
    """Non-converting sends per (tier, value band), nulls as their own group."""
    return non_converters.groupBy("tier", "value_band").agg(F.count(F.lit(1)).cast("bigint").alias("sends"))


def campaign_health(kpis: DataFrame, lift: DataFrame, lag: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Grade of the overall CVR, tier A lift against its target, and the
    same-day and late (days 2-3) conversion shares.  The inputs are one row,
    a few rows and four rows; they are combined by one global aggregate."""
    facts = (
        kpis.select(F.lit("cvr").alias("metric"), F.col("cvr").alias("value"))
        .unionByName(
            lift.where((F.col("dimension") == "tier") & (F.col("segment") == "A")).select(
                F.lit("tier_a_lift").alias("metric"), F.col("lift").alias("value")
            )
        )
        .unionByName(
            lag.select(
                F.when(F.col("days_to_convert") == 0, F.lit("same_day"))
                .when(F.col("days_to_convert") >= 2, F.lit("late"))
                .otherwise(F.lit("next_day"))
                .alias("metric"),
                F.col("share").alias("value"),
            )
        )
    )
    one = facts.agg(
        F.max(F.when(F.col("metric") == "cvr", F.col("value"))).alias("cvr"),
        F.max(F.when(F.col("metric") == "tier_a_lift", F.col("value"))).alias("tier_a_lift"),
        F.max(F.when(F.col("metric") == "same_day", F.col("value"))).alias("same_day_share"),
        F.sum(F.when(F.col("metric") == "late", F.col("value"))).alias("late_share"),
    )
    cvr = F.col("cvr")
    grade = (
        F.when(cvr > policy.excellent_cvr, F.lit("excellent"))
        .when(cvr >= policy.good_cvr, F.lit("good"))
        .when(cvr < policy.good_cvr, F.lit("review"))
    )
    return one.select(
        "cvr",
        grade.alias("grade"),
        "tier_a_lift",
        F.coalesce(F.col("tier_a_lift") > policy.tier_a_lift_target, F.lit(False)).alias("tier_a_lift_ok"),
        "same_day_share",
        "late_share",
    )


def report_order(summary: DataFrame) -> DataFrame:
    """Report position of each summary row: batches by send date (undated
    after dated), then batch id; the total row last."""
    order = [
        F.col("is_total").asc(),
        F.col("send_date").asc_nulls_last(),
        F.col("batch_id").asc_nulls_last(),
    ]
    return number_rows(summary.select("batch_id", "is_total", "send_date"), order, "position").select(
        "batch_id", "is_total", "position"
    )


def display_columns(summary: DataFrame) -> DataFrame:
    """Summary figures as report text."""
    return summary.select(
        "batch_id",
        "is_total",
        F.concat(C.fixed_one_decimal("cvr"), F.lit("%")).alias("cvr_text"),
        C.money_text("revenue").alias("revenue_text"),
        F.concat(F.col("sent").cast("string"), F.lit(" sends")).alias("sent_text"),
    )


def daily_campaign_trend(summary: DataFrame, days: int = 7) -> DataFrame:
    """Per send date: sent, converted and revenue, and the CVR over the
    trailing ``days`` days.  Each date's figures are copied forward to the
    dates whose window they fall in (a fixed fan-out of ``days``) and summed
    there, which keeps the rolling sum a plain grouped aggregate."""
    daily = (
        summary.where(~F.col("is_total") & F.col("send_date").isNotNull())
        .groupBy("send_date")
        .agg(
            F.sum("sent").alias("sent"),
            F.sum("converted").alias("converted"),
            F.sum("revenue").alias("revenue"),
        )
    )
    spread = daily.select(
        F.explode(F.sequence(F.col("send_date"), F.date_add("send_date", days - 1))).alias("send_date"),
        F.col("sent").alias("w_sent"),
        F.col("converted").alias("w_converted"),
    )
    window_sums = spread.groupBy("send_date").agg(
        F.sum("w_sent").alias("w_sent"), F.sum("w_converted").alias("w_converted")
    )
    return daily.join(window_sums, "send_date", "inner").select(
        "send_date",
        F.col("sent").cast("bigint"),
        F.col("converted").cast("bigint"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
        C.percent("w_converted", "w_sent").alias("cvr_7d"),
    )


def tier_threshold_backtest(outcomes: DataFrame, thresholds: list[int]) -> DataFrame:
    """Sends with event_count >= t and how many converted, for each t.  Each
    send is expanded only to the thresholds it meets (at most
    ``len(thresholds)`` rows), then summed per threshold."""
    ts = sorted(thresholds)
    spark = outcomes.sparkSession
    grid = spark.createDataFrame([(t,) for t in ts], "threshold int")
    met = F.filter(F.array(*[F.lit(t) for t in ts]), lambda t: t <= F.col("event_count"))
    expanded = outcomes.where(F.col("event_count").isNotNull()).select(
        F.explode(met).alias("threshold"), F.col("converted").cast("int").alias("conv")
    )
    counts = expanded.groupBy("threshold").agg(F.count(F.lit(1)).alias("sent"), F.sum("conv").alias("converted"))
    return F.broadcast(grid).join(counts, "threshold", "left").select(
        F.col("threshold").cast("int"),
        F.coalesce("sent", F.lit(0)).cast("bigint").alias("sent"),
        F.coalesce("converted", F.lit(0)).cast("bigint").alias("converted"),
        C.percent(F.coalesce("converted", F.lit(0)), F.coalesce("sent", F.lit(0))).alias("cvr"),
    )


def tier_cvr_by_batch(outcomes: DataFrame) -> DataFrame:
    """Per (batch, tier): sends, converted sends, conversion rows and CVR."""
    return outcomes.groupBy("batch_id", "tier").agg(
        F.count(F.lit(1)).cast("bigint").alias("sent"),
        F.count_if("converted").cast("bigint").alias("converted"),
        F.sum("orders").cast("bigint").alias("orders"),
    ).withColumn("cvr", C.percent("converted", "sent"))


def send_frequency_per_phone(sends: DataFrame, conversions: DataFrame) -> DataFrame:
    """Per cleaned phone: sends, distinct batches, first and last parsed send
    date, conversion rows of its sends and their revenue."""
    reachable = sends.where(F.col("phone_clean").isNotNull())
    per_send = conversions.groupBy("batch_id", "seq").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_amount").alias("revenue")
    )
    joined = reachable.join(per_send, ["batch_id", "seq"], "left")
    per_phone_batch = joined.groupBy("phone_clean", "batch_id").agg(
        F.count(F.lit(1)).alias("sends"),
        F.min("send_date_parsed").alias("first_send"),
        F.max("send_date_parsed").alias("last_send"),
        F.sum("orders").alias("conversions"),
        F.sum("revenue").alias("revenue"),
    )
    return per_phone_batch.groupBy("phone_clean").agg(
        F.sum("sends").cast("bigint").alias("sends"),
        F.count(F.lit(1)).cast("bigint").alias("batches"),
        F.min("first_send").alias("first_send"),
        F.max("last_send").alias("last_send"),
        F.coalesce(F.sum("conversions"), F.lit(0)).cast("bigint").alias("conversions"),
        _money_sum("revenue").alias("revenue"),
    ).withColumnRenamed("phone_clean", "phone")


def cooldown_length_backtest(outcomes: DataFrame, previous_days: DataFrame, lengths: list[int]) -> DataFrame:
    """For each candidate cooldown length: how many past sends came within
    that many days after an earlier send to the same phone (and so would
    have been suppressed), and how many of those converted.

    A first-order replay: each send is judged against the history as it
    happened.  Sends are reduced to counts per gap in days before the lengths
    are applied, so only one row per distinct gap meets the list of lengths.
    """
    gap = F.datediff("send_date_parsed", "previous_send_date")
    per_send = outcomes.join(
        previous_days.select("phone_clean", "send_date_parsed", "previous_send_date"),
        ["phone_clean", "send_date_parsed"],
        "left",
    )
    per_gap = per_send.groupBy(gap.alias("gap")).agg(
        F.count(F.lit(1)).alias("sends"), F.count_if("converted").alias("converted")
    )
    trial = per_gap.select("*", F.explode(F.array(*[F.lit(n) for n in lengths])).alias("cooldown_days"))
    hit = F.col("gap").isNotNull() & (F.col("gap") <= F.col("cooldown_days"))
    summed = trial.groupBy("cooldown_days").agg(
        F.sum("sends").cast("bigint").alias("sends"),
        F.sum("converted").cast("bigint").alias("converted_sends"),
        F.coalesce(F.sum(F.when(hit, F.col("sends"))), F.lit(0)).cast("bigint").alias("suppressed_sends"),
        F.coalesce(F.sum(F.when(hit, F.col("converted"))), F.lit(0)).cast("bigint").alias("suppressed_converted"),
    )
    return summed.select(
        "cooldown_days",
        "sends",
        "suppressed_sends",
        (F.col("sends") - F.col("suppressed_sends")).alias("kept_sends"),
        "suppressed_converted",
        F.round(F.try_divide(F.col("suppressed_converted") * 100.0, F.col("converted_sends")), 2).alias(
            "lost_conversion_pct"
        ),
        F.round(
            F.try_divide(F.col("suppressed_converted") * 100.0, F.col("suppressed_sends")), 2
        ).alias("suppressed_cvr_pct"),
    )


def tier_transition(outcomes: DataFrame, previous_days: DataFrame) -> DataFrame:
    """Repeat sends by how the phone's intent tier and value band moved since
    its previous send day: sends, converted sends and conversion rate per
    (previous tier, tier, previous band, band).

    The previous send is the first (batch, seq) of the phone's previous send
    day (``previous_send_days``); its tier and band are joined back by that
    key, so no phone's sends are gathered together.  First sends of a phone
    have no previous send and are left out.
    """
    earlier = outcomes.select(
        F.struct("batch_id", "seq").alias("previous"),
        F.col("tier").alias("previous_tier"),
        F.col("value_band").alias("previous_band"),
    )
    repeat = (
        outcomes.join(
            previous_days.where(F.col("previous").isNotNull()).select("phone_clean", "send_date_parsed", "previous"),
            ["phone_clean", "send_date_parsed"],
        )
        .join(earlier, "previous", "left")
    )
    return (
        repeat.groupBy("previous_tier", "tier", "previous_band", F.col("value_band").alias("band"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("sends"), F.count_if("converted").cast("bigint").alias("converted"))
        .select(
            "previous_tier",
            "tier",
            "previous_band",
            "band",
            "sends",
            "converted",
            F.round(F.col("converted") * 100.0 / F.col("sends"), 2).alias("cvr_pct"),
        )
    )
