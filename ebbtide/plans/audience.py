"""Daily audience job and its steps as runnable jobs.

``AudienceBuild`` lays out every stage of the day's build as lazy frames:
export rows of the run date are parsed, filtered and tiered, matched to the
customer snapshot, kept when reachable, joined by backfilled new members,
then cooldown, opt-out, one-per-phone and same-day suppression run in that
order.  ``build_audience`` runs it end to end and writes the lists.
"""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.config import RunConfig
from ebbtide.functions import columns as C
from ebbtide.operators import activity as act
from ebbtide.operators import audience as aud
from ebbtide.operators import ledger as led
from ebbtide.plans.inputs import RunInputs
from ebbtide.session import new_run_folder
from ebbtide.sources import sinks

log = logging.getLogger(__name__)

REVIEW_COLUMNS = [
    "full_name",
    "phone",
    "email",
    "tier",
    "value_band",
    "event_count",
    "key_events",
    "sessions",
    "lifetime_spend_raw",
    "order_count",
    "message_type",
    "customer_id",
]


class AudienceBuild:
    """Every stage of one day's audience build, as lazy DataFrames."""

    def __init__(self, inputs: RunInputs):
        self.inputs = inputs
        self.config = inputs.config
        self.policy = inputs.policy
        self.as_of = inputs.config.as_of

    @cached_property
    def parsed_today(self) -> DataFrame:
        return self.inputs.activity_today

    @cached_property
    def valid_today(self) -> DataFrame:
        return act.stream_filter(act.valid_id_filter(self.parsed_today, self.policy), self.config.stream_token)

    @cached_property
    def tiered_today(self) -> DataFrame:
        return act.intent_tier(act.non_purchasers(self.valid_today), self.policy)

    @cached_property
    def unmatched(self) -> DataFrame:
        return aud.unmatched_visitors(self.tiered_today, self.inputs.customers_raw)

    @cached_property
    def matched(self) -> DataFrame:
        return aud.customer_match(self.tiered_today, self.inputs.customers_raw)

    @cached_property
    def reachable(self) -> DataFrame:
        return aud.reachable_filter(self.matched, self.policy)

    @cached_property
    def backfill(self) -> DataFrame:
        return aud.new_member_backfill(self.unmatched, self.tiered_today, self.inputs.members, self.policy)

    @cached_property
    def candidates(self) -> DataFrame:
        matched = aud.matched_candidates(self.reachable, self.policy)
        return matched.unionByName(self.backfill.select(*aud.AUDIENCE_COLUMNS))

    @cached_property
    def active_cooldown(self) -> DataFrame:
        return led.active_cooldown(self.inputs.cooling_sends, self.as_of, self.policy)

    @cached_property
    def flagged(self) -> DataFrame:
        """Candidates with the first suppression rule that removes them."""
        return aud.suppression_reasons(self.candidates, self.active_cooldown, self.inputs.optout_phones)

    @cached_property
    def after_cooldown(self) -> DataFrame:
        reason = F.col("drop_reason")
        return self.flagged.where(reason.isNull() | (reason != "cooldown")).select(*aud.AUDIENCE_COLUMNS)

    @cached_property
    def after_optout(self) -> DataFrame:
        return self.flagged.where(F.col("drop_reason").isNull()).select(*aud.AUDIENCE_COLUMNS)

    @cached_property
    def deduped(self) -> DataFrame:
        return aud.phone_dedup(self.after_optout)

    @cached_property
    def orders_today(self) -> DataFrame:
        return aud.orders_on(self.inputs.orders, self.as_of)

    @cached_property
    def final(self) -> DataFrame:
        return aud.same_day_suppression(self.deduped, self.orders_today, self.policy.same_day_match)

    @cached_property
    def same_day_removals(self) -> DataFrame:
        return aud.same_day_removals(self.deduped, self.orders_today, self.policy.same_day_match)

    def funnel(self) -> DataFrame:
        """Rows surviving or removed at each stage, one row per stage.

        Five one-row global aggregates (so an empty stage still reports 0):
        the day's export rows classified in one pass, the matched rows with
        and without a usable phone, the unmatched ids, the flagged candidates
        with their drop reasons, and the deduplicated and final audiences.
        """
        policy, token = self.policy, self.config.stream_token
        uid = C.trim_ws("user_id")
        valid = uid.rlike(policy.id_pattern) & F.coalesce(F.col("stream_name").contains(token), F.lit(False))
        buys_nothing = (F.col("purchase_revenue") == 0) & (F.col("transactions") == 0)
        tier = F.when(valid & buys_nothing, C.intent_tier("event_count", "key_events", policy))
        phone = C.clean_phone(C.best_phone(*aud.PHONE_COLUMNS), policy)
        reason = F.col("drop_reason")
        parts = [
            self.parsed_today.agg(
                F.count(F.lit(1)).alias("raw_rows"),
                F.count_if(valid).alias("valid_rows"),
                F.count_if(tier == "A").alias("tier_a"),
                F.count_if(tier == "B").alias("tier_b"),
                F.count_if(tier == "C").alias("tier_c"),
            ),
            self.unmatched.agg(F.count(F.lit(1)).alias("unmatched_ids")),
            self.matched.agg(F.count(F.lit(1)).alias("matched"), F.count(phone).alias("reachable")),
            self.flagged.agg(
                F.count_if(F.col("source") == "backfill").alias("backfilled"),
                F.count(F.lit(1)).alias("candidates"),
                F.count_if(reason == "cooldown").alias("removed_cooldown"),
                F.count_if(reason == "optout").alias("removed_optout"),
            ),
            self.deduped.agg(F.count(F.lit(1)).alias("after_dedup")),
            self.final.agg(F.count(F.lit(1)).alias("final")),
        ]
        facts = None
        for part in parts:
            stacked = part.select(F.explode(F.map_from_arrays(
                F.array(*[F.lit(c) for c in part.columns]), F.array(*[F.col(c).cast("bigint") for c in part.columns])
            )).alias("name", "value"))
            facts = stacked if facts is None else facts.unionByName(stacked)
        wide = facts.agg(*[F.max(F.when(F.col("name") == n, F.col("value"))).alias(n) for n in _STAGE_INPUTS])
        derived = {
            "no_phone": F.col("matched") - F.col("reachable"),
            "removed_duplicate_phone": F.col("candidates") - F.col("removed_cooldown") - F.col("removed_optout")
            - F.col("after_dedup"),
            "removed_same_day": F.col("after_dedup") - F.col("final"),
        }
        values = [
            F.struct(F.lit(s).alias("stage"), derived.get(s, F.col(s)).cast("bigint").alias("rows"))
            for s in FUNNEL_STAGES
        ]
        return wide.select(F.explode(F.array(*values)).alias("s")).select("s.stage", "s.rows")


FUNNEL_STAGES = [
    "raw_rows",
    "valid_rows",
    "tier_a",
    "tier_b",
    "tier_c",
    "unmatched_ids",
    "matched",
    "no_phone",
    "backfilled",
    "candidates",
    "removed_cooldown",
    "removed_optout",
    "removed_duplicate_phone",
    "removed_same_day",
    "final",
]
_STAGE_INPUTS = [
    "raw_rows",
    "valid_rows",
    "tier_a",
    "tier_b",
    "tier_c",
    "unmatched_ids",
    "matched",
    "reachable",
    "backfilled",
    "candidates",
    "removed_cooldown",
    "removed_optout",
    "after_dedup",
    "final",
]


def _build(spark: SparkSession, source_dir: str, config: RunConfig | None) -> AudienceBuild:
    return AudienceBuild(RunInputs(spark, source_dir, config))


# --- single steps over the whole export, runnable on their own --------------


def valid_id_filter_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Export rows (all dates) whose visitor id is a valid shop customer id."""
    i = RunInputs(spark, source_dir, config)
    return act.valid_id_filter(i.activity, i.policy).select("export_date", "file_name", "line_no", "user_id")


def stream_filter_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Valid-id export rows of the shop's own web stream."""
    i = RunInputs(spark, source_dir, config)
    rows = act.stream_filter(act.valid_id_filter(i.activity, i.policy), i.config.stream_token)
    return rows.select("export_date", "file_name", "line_no", "user_id", "stream_name")


def _tiered_all_dates(i: RunInputs) -> DataFrame:
    return act.tiered_visitors(i.activity, i.config.stream_token, i.policy)


def non_purchasers_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Shop-stream visitors with no revenue and no transactions."""
    i = RunInputs(spark, source_dir, config)
    rows = act.non_purchasers(act.stream_filter(act.valid_id_filter(i.activity, i.policy), i.config.stream_token))
    return rows.select("export_date", "file_name", "line_no", "user_id", "event_count", "key_events", "sessions")


def intent_tier_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Non-purchasing visitors graded A, B or C."""
    i = RunInputs(spark, source_dir, config)
    return _tiered_all_dates(i).select(
        "export_date", "file_name", "line_no", "user_id", "event_count", "key_events", "sessions", "tier"
    )


def tier_counts_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Tiered rows per export date and tier, zeros included."""
    i = RunInputs(spark, source_dir, config)
    return act.tier_counts(_tiered_all_dates(i), i.tables.activity_export())


def customer_match_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Tiered visitors joined to snapshot records on customer id."""
    i = RunInputs(spark, source_dir, config)
    return aud.customer_match(_tiered_all_dates(i), i.customers_raw).select(*aud.MATCH_COLUMNS)


def unmatched_visitors_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Tiered visitor ids with no snapshot record, per export day."""
    i = RunInputs(spark, source_dir, config)
    return aud.unmatched_visitors(_tiered_all_dates(i), i.customers_raw).select("export_date", "user_id", "tier")


def reachable_filter_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Matched customers with a usable phone."""
    i = RunInputs(spark, source_dir, config)
    matched = aud.customer_match(_tiered_all_dates(i), i.customers_raw)
    return aud.reachable_filter(matched, i.policy).select(
        "file_name", "line_no", "export_date", "tier", "event_count", "customer_id", "phone"
    )


# --- steps of the day's build -------------------------------------------------


def new_member_backfill_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """New members among today's unmatched visitors, as tier B prospects."""
    return _build(spark, source_dir, config).backfill.select(*aud.AUDIENCE_COLUMNS)


def cooldown_suppression_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Today's candidates minus phones in an active cooldown."""
    return _build(spark, source_dir, config).after_cooldown.select(*aud.AUDIENCE_COLUMNS)


def optout_suppression_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Candidates after cooldown, minus opted-out phones."""
    return _build(spark, source_dir, config).after_optout.select(*aud.AUDIENCE_COLUMNS)


def phone_dedup_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """The best-ranked candidate per phone."""
    return _build(spark, source_dir, config).deduped.select(*aud.AUDIENCE_COLUMNS)


def same_day_suppression_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Deduplicated audience minus people who ordered today.  Writes those
    removed with their order ids.  Fails when the orders table has no order on
    the run date (the check cannot be made)."""
    build = _build(spark, source_dir, config)
    require_orders_on(build)
    sinks.write_table(build.same_day_removals, f"{_folder(build.inputs)}/same_day_removals")
    return build.final.select(*aud.AUDIENCE_COLUMNS)


def priority_order_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Today's audience numbered in sending priority."""
    build = _build(spark, source_dir, config)
    return aud.priority_order(build.final).select("phone", "tier", "event_count", "customer_id", "priority")


def audience_funnel_job(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Counts at each stage of today's build, stored with the run date."""
    build = _build(spark, source_dir, config)
    funnel = build.funnel().withColumn("run_date", F.lit(build.as_of))
    return sinks.write_table(funnel, f"{_folder(build.inputs)}/funnel").drop("run_date")


def require_orders_on(build: AudienceBuild) -> None:
    """Stop when no order of the run date is present: same-day suppression
    would silently remove nobody."""
    if build.orders_today.limit(1).count() == 0:
        raise RuntimeError(f"no orders dated {build.as_of} in the orders table; same-day check impossible")


# --- the whole job -----------------------------------------------------------


class AudienceResult:
    """Tables written by ``run_audience`` (each read back from storage)."""

    def __init__(self, folder: str, audience: DataFrame, funnel: DataFrame, removals: DataFrame, unmatched: DataFrame):
        self.folder = folder
        self.audience = audience
        self.funnel = funnel
        self.removals = removals
        self.unmatched = unmatched

    def review_list(self) -> DataFrame:
        return self.audience.orderBy("priority").select(*REVIEW_COLUMNS)

    def upload_list(self, country_code: str) -> DataFrame:
        return self.audience.select(F.lit(country_code).alias("country_code"), "phone", "priority")


def run_audience(inputs: RunInputs, folder: str) -> AudienceResult:
    """Build today's audience and write it with its lists and funnel.

    Writes, under ``folder``: ``audience`` (with priority), ``review`` (the
    twelve-column list in priority order), ``upload`` (one CSV file of
    country code and phone), ``funnel`` (with the run date),
    ``same_day_removals`` and ``unmatched``.  The ledger is not touched.
    """
    build = AudienceBuild(inputs)
    require_orders_on(build)
    # Each of these feeds several tables; the customers are joined once for all.
    shared = (build.tiered_today, build.matched, build.unmatched, build.flagged, build.deduped)
    for frame in shared:
        frame.persist()
    try:
        audience = sinks.write_table(aud.priority_order(build.final), f"{folder}/audience")
        funnel = sinks.write_table(
            build.funnel().withColumn("run_date", F.lit(build.as_of)), f"{folder}/funnel"
        )
        removals = sinks.write_table(build.same_day_removals, f"{folder}/same_day_removals")
        unmatched = sinks.write_table(build.unmatched, f"{folder}/unmatched")
    finally:
        for frame in shared:
            frame.unpersist()
    result = AudienceResult(folder, audience, funnel, removals, unmatched)
    sinks.write_table(result.review_list(), f"{folder}/review")
    upload = result.upload_list(inputs.policy.country_code)
    sinks.write_delimited(upload, f"{folder}/upload", columns=["country_code", "phone"], order=["priority"])
    unknown = unmatched.count()
    if unknown:
        log.warning("%d visitors with no customer record on %s, all listed in %s/unmatched", unknown, build.as_of, folder)
    return result


def _folder(inputs: RunInputs) -> str:
    """Where the day's lists go: the run's workspace, or else a new folder."""
    workspace = inputs.config.workspace
    return f"{workspace}/audience" if workspace else new_run_folder(inputs.spark, "audience")


def build_audience(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Whole daily audience job; returns the written audience with priority."""
    inputs = RunInputs(spark, source_dir, config)
    return run_audience(inputs, _folder(inputs)).audience.select(*aud.AUDIENCE_COLUMNS, "priority")


def audience_review(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """The written review list of today's audience."""
    inputs = RunInputs(spark, source_dir, config)
    result = run_audience(inputs, _folder(inputs))
    return spark.read.parquet(f"{result.folder}/review")


def upload_list(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """The written upload list (country code and phone), read back as text."""
    inputs = RunInputs(spark, source_dir, config)
    result = run_audience(inputs, _folder(inputs))
    return spark.read.schema("country_code string, phone string").option("header", True).csv(f"{result.folder}/upload")
