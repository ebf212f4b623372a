"""Process report queries that run against a folder of source tables."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from waymark.plans.cycles.model import Cycles
from waymark.plans.cycles.rules import DEFAULT_RULES, CycleRules
from waymark.plans.process import progress, publish, reviews, speed
from waymark.sources.catalog import Sources
from waymark.sources.scratch import new_scratch_folder

REPORT_DATE = date(2023, 1, 1)


def milestone_durations(
    spark: SparkSession, data_dir: str, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the duration of each cycle step by quarter, to identify bottlenecks."""
    return speed.compute_step_durations(
        Cycles.in_folder(spark, data_dir, rules).timeline
    )


def sla_compliance(
    spark: SparkSession,
    data_dir: str,
    target_days: Mapping[str, int] = speed.DEFAULT_TARGET_DAYS,
    report_date: date = REPORT_DATE,
    rules: CycleRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute SLA compliance for each milestone, measured from the previous milestone."""
    return speed.compute_sla_compliance(
        Cycles.in_folder(spark, data_dir, rules).timeline, target_days, report_date
    )


def completion_survival(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    rules: CycleRules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate time from signing to completion per customer segment, right-censoring open cycles to avoid bias."""
    cycles = Cycles.in_folder(spark, data_dir, rules)
    cycle_dates = cycles.timeline.select(
        "macro_id", "new_signing_date", "new_completion_date", "new_termination_date"
    )
    signed_cycles = cycle_dates.dropna(subset="new_signing_date")
    return speed.compute_completion_survival(
        cycles.with_traits(signed_cycles, "segment"), "segment", report_date
    )


def milestone_funnel(
    spark: SparkSession, data_dir: str, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Count the leads in each monthly cohort that reach each milestone, lose interest or request termination."""
    return progress.funnel(Cycles.in_folder(spark, data_dir, rules).timeline)


def cycle_states(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    rules: CycleRules = DEFAULT_RULES,
) -> DataFrame:
    """Return every cycle's state, furthest milestone and idle time, for following up on open cycles."""
    return progress.build_work_list(
        Cycles.in_folder(spark, data_dir, rules).timeline, report_date
    )


def open_cycles_daily(
    spark: SparkSession, data_dir: str, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the daily backlog: the number of cycles opened, closed and still open."""
    return progress.compute_daily_backlog(
        Cycles.in_folder(spark, data_dir, rules).timeline
    )


def milestone_paths(
    spark: SparkSession, data_dir: str, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Return the observed milestone sequences, to identify skipped steps and late documents."""
    return progress.paths(Cycles.in_folder(spark, data_dir, rules).timeline)


def cycle_event_log(
    spark: SparkSession, data_dir: str, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Publish and return the log of every cycle's sales and delivery events, with the source of each event."""
    return publish.publish_event_log(
        Sources.in_folder(spark, data_dir), new_scratch_folder(spark), rules
    )


def resubmission_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how often milestone documents are reapproved, and the delay attributed to the next milestone."""
    sources = Sources.in_folder(spark, data_dir)
    return reviews.summarise_reapprovals(sources["crm_docs"], sources["crm_status"])


def review_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean duration of transitions between review events."""
    sources = Sources.in_folder(spark, data_dir)
    return reviews.transitions(sources["crm_docs"], sources["crm_status"])


def approx_approval_wait(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate percentiles of the wait from submission to first approval, per document type and quarter."""
    sources = Sources.in_folder(spark, data_dir)
    return reviews.estimate_approval_wait_percentiles(
        sources["crm_docs"], sources["crm_status"], rank_error
    )
