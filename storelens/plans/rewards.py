"""Loyalty programme jobs over ``reward_events``, ``reward_customers`` and
``reward_offers`` in ``base_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import journeys as J
from storelens.operators import quality, reach
from storelens.operators import rewards as R
from storelens.session import job_dir
from storelens.sources.clean_events import read_clean, write_by_day
from storelens.sources.sinks import write_parquet_tables
from storelens.sources.tables import read_table


def tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, base_dir, "reward_events"),
        read_table(spark, base_dir, "reward_customers"),
        read_table(spark, base_dir, "reward_offers"),
    )


def clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean enriched events, as a lazy plan over the raw tables."""
    return R.clean_events(*tables(spark, base_dir))


def events_with_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct events of all members, known or not, with their offers' attributes,
    for analyses that join the members last."""
    events, _, offers = tables(spark, base_dir)
    return R.attach_offers(R.distinct_parsed_events(events), offers)


def _deduped(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.dedupe_events(*tables(spark, base_dir))


def parse_event_payload(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.parse_event_payload(read_table(spark, base_dir, "reward_events"))


def enrich_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.enrich_events(*tables(spark, base_dir))


def dedupe_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return _deduped(spark, base_dir)


def clean_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean(spark, base_dir)


def duplicate_events(spark: SparkSession, base_dir: str) -> DataFrame:
    events, customers, _ = tables(spark, base_dir)
    return R.duplicate_events(events, customers)


def customer_events_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spot check of the member and time with the most repeated events."""
    return R.customer_events_at_busiest(*tables(spark, base_dir))


def missing_gender_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.missing_gender_events(_deduped(spark, base_dir))


def unknown_reference_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.unknown_reference_events(*tables(spark, base_dir))


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.customer_segments(read_table(spark, base_dir, "reward_customers"))


def completed_offers_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.completed_offers_by_type(clean(spark, base_dir))


def offer_completion_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.offer_completion_rate(clean(spark, base_dir))


def offer_funnel_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.offer_funnel_by_type(clean(spark, base_dir))


def offer_completion_rate_by_offer(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.offer_completion_rate_by_offer(clean(spark, base_dir))


def post_view_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.post_view_transactions(clean(spark, base_dir))


def post_view_transactions_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.post_view_transactions_by_type(clean(spark, base_dir))


def loyal_segment_pareto(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.loyal_segment_pareto(clean(spark, base_dir))


def loyal_customers_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.loyal_customers_by_gender(clean(spark, base_dir))


def loyal_segments_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.loyal_segments_by_gender(clean(spark, base_dir))


def unseen_completions_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    customers = read_table(spark, base_dir, "reward_customers")
    per_member = R.unseen_completions(events_with_offers(spark, base_dir))
    return R.unseen_completions_by_type(R.of_known_members(per_member, customers))


def offer_success_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.offer_success_by_segment(clean(spark, base_dir))


def completion_rate_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.completion_rate_by_segment(clean(spark, base_dir))


def customer_event_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    events, customers, _ = tables(spark, base_dir)
    return R.of_known_members(R.customer_event_summary(R.distinct_parsed_events(events)), customers)


def member_cohort_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    events, customers, _ = tables(spark, base_dir)
    return R.member_cohort_activity(R.customer_event_summary(R.distinct_parsed_events(events)), customers)


def approx_loyal_segment_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.approx_loyal_segment_customers(clean(spark, base_dir))


def approx_successful_customers_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.approx_successful_customers_by_type(clean(spark, base_dir))


# ---------------------------------------------------------------- table jobs


def ingest_tables(spark: SparkSession, base_dir: str, target: str) -> DataFrame:
    """Read the three programme tables with their declared types (failing on
    a missing column or another type), store them as typed tables under
    ``target`` and store the audit of their declared key and length
    constraints.  Returns the audit rows (10, zero counts kept)."""
    audits = []
    for name, (key, lengths) in R.DECLARED_CONSTRAINTS.items():
        typed = read_table(spark, base_dir, name)
        path = f"{target.rstrip('/')}/{name}"
        typed.write.mode("overwrite").parquet(path)
        audits.append(quality.constraint_violations(spark.read.parquet(path), name, key, lengths))
    audit_path = f"{target.rstrip('/')}/constraint_audit"
    quality.union_all(audits).write.mode("overwrite").parquet(audit_path)
    return spark.read.parquet(audit_path)


def rewards_tables_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_tables(spark, base_dir, job_dir(spark, base_dir, "rewards", "tables"))


def constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The declared-constraint audit alone, without writing the tables."""
    audits = [
        quality.constraint_violations(read_table(spark, base_dir, name), name, key, lengths)
        for name, (key, lengths) in R.DECLARED_CONSTRAINTS.items()
    ]
    return quality.union_all(audits)


def prepare_clean_events(events: DataFrame, customers: DataFrame, offers: DataFrame, target: str) -> DataFrame:
    """Build the clean enriched event table and store it at ``target``,
    replacing any earlier build; returns the stored table.

    The table is partitioned by day of event time (see
    ``storelens.sources.clean_events``), so spot checks and time-ranged
    rollups read only the days they need."""
    write_by_day(R.clean_events(events, customers, offers), target, "overwrite")
    return read_clean(events.sparkSession, target)


def rewards_events_prepare(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare_clean_events(*tables(spark, base_dir), job_dir(spark, base_dir, "rewards", "clean_events"))


# The five analyses of the rewards report, in report order.
REPORT_ANALYSES = {
    "completed_offers_by_type": R.completed_offers_by_type,
    "offer_completion_rate": R.offer_completion_rate,
    "post_view_transactions": R.post_view_transactions,
    "loyal_segment_pareto": R.loyal_segment_pareto,
    "offer_success_by_segment": R.offer_success_by_segment,
}


def offer_report(spark: SparkSession, events, customers, offers, target: str) -> DataFrame:
    """Clean the event log once into a stored table, then run the five
    analyses over the stored table and store each result.  Returns an index:
    result, rows, path."""
    root = target.rstrip("/")
    cleaned = prepare_clean_events(events, customers, offers, f"{root}/clean_events")
    paths = write_parquet_tables({name: op(cleaned) for name, op in REPORT_ANALYSES.items()}, root)
    frames = [
        spark.read.parquet(path)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("result"), "rows", F.lit(path).alias("path"))
        for name, path in paths.items()
    ]
    return quality.union_all(frames)


def rewards_offer_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return offer_report(spark, *tables(spark, base_dir), job_dir(spark, base_dir, "rewards", "report"))


def _window_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    customers = read_table(spark, base_dir, "reward_customers")
    return R.of_known_members(R.open_window_purchases(events_with_offers(spark, base_dir)), customers)


def offer_attribution_by_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.offer_attribution_by_duration(_window_purchases(spark, base_dir))


def offer_reward_cost_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.offer_reward_cost_by_type(clean(spark, base_dir))


def offer_window_spend_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.offer_window_spend_by_type(_window_purchases(spark, base_dir))


def received_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The journeys of all offers that known members received, as a lazy plan."""
    customers = read_table(spark, base_dir, "reward_customers")
    return R.of_known_members(J.offer_journeys(events_with_offers(spark, base_dir)), customers)


def _stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` as a table at ``path`` that replaces an earlier one."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def offer_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores the journeys of all received offers, replacing an earlier build."""
    path = job_dir(spark, base_dir, "rewards", "journeys")
    received_offers(spark, base_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def offer_targeting_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores the next offer type for every member, replacing an earlier plan."""
    path = job_dir(spark, base_dir, "rewards", "targeting_plan")
    plan = J.offer_targeting_plan(received_offers(spark, base_dir), read_table(spark, base_dir, "reward_customers"))
    plan.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def offer_spend_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reads the events and the journeys several times, so both are stored first, in
    the order in which they come: all reads are of the whole tables."""
    cleaned = _stored(clean(spark, base_dir), job_dir(spark, base_dir, "rewards", "spend_lift_events"))
    journeys = _stored(J.offer_journeys(cleaned), job_dir(spark, base_dir, "rewards", "spend_lift_journeys"))
    return J.offer_spend_lift(cleaned, journeys)


def offer_completion_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    events, customers, _ = tables(spark, base_dir)
    hours = events.groupBy("customer_id").agg(F.max("time").alias("time"))
    last = R.of_known_members(hours, customers).agg(F.max("time")).scalar()
    return reach.offer_completion_curve(received_offers(spark, base_dir), last)


def channel_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    _, customers, offers = tables(spark, base_dir)
    return reach.channel_reach(received_offers(spark, base_dir), customers, offers)
