"""Entry points that run each streaming job once over a folder of source tables and write to a scratch folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from waymark.sources.catalog import Sources
from waymark.sources.scratch import new_scratch_folder
from waymark.streaming import alerts, approvals, projects, vacancies


def stream_first_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's first and last approval, updated incrementally from the event log stream."""
    return approvals.track_first_approvals(
        Sources.in_folder(spark, data_dir), new_scratch_folder(spark)
    )


def stream_stage_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the milestones reached so far in each sales and delivery stage."""
    return approvals.track_stage_progress(
        Sources.in_folder(spark, data_dir), new_scratch_folder(spark)
    )


def stream_daily_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact approval counts per local date and document type, handling duplicate and late events."""
    return approvals.track_daily_approvals(
        Sources.in_folder(spark, data_dir), new_scratch_folder(spark)
    )


def stream_review_turnaround(
    spark: SparkSession, data_dir: str, within_days: int = 14
) -> DataFrame:
    """Return each submission with its decision, or a null decision if none was made in ``within_days`` days."""
    return alerts.track_review_turnaround(
        Sources.in_folder(spark, data_dir), new_scratch_folder(spark), within_days
    )


def stream_stalled_leads(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2023, 1, 1),
    inactivity_days: int = 14,
) -> DataFrame:
    """Return alerts for unsigned leads with no document activity for ``inactivity_days`` days, and when it resumed."""
    return alerts.track_stalled_leads(
        Sources.in_folder(spark, data_dir),
        new_scratch_folder(spark),
        now,
        inactivity_days,
    )


def stream_project_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's current contract, size and billing status from the project history stream."""
    return projects.track_project_state(
        Sources.in_folder(spark, data_dir), new_scratch_folder(spark)
    )


def stream_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return skill demand per fetch date and region, updated incrementally from new extracts."""
    return vacancies.track_skill_demand(
        Sources.in_folder(spark, data_dir), new_scratch_folder(spark)
    )
