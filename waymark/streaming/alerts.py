"""Alerts for submissions awaiting a decision and for inactive leads. All timestamps are UTC.

A late-arriving event can change any earlier result for its document or lead. Each batch is therefore appended
to a log sorted by that key, and results are recomputed from the logged history of only the documents or
leads that appear in the batch.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, expr, when

from waymark.functions.times import days, timestamp_literal
from waymark.operators.running import max_before, min_after, running
from waymark.operators.skew import lookup_join, prune_by_keys, semi_join
from waymark.operators.temporal import asof_join_forward
from waymark.plans.cycles.leads import find_leads_in_batch
from waymark.plans.cycles.model import LEAD_TABLES
from waymark.plans.cycles.rules import (
    APPROVAL,
    DEFAULT_RULES,
    REJECTION,
    SUBMISSION,
    CycleRules,
)
from waymark.sources.catalog import Sources
from waymark.sources.scratch import materialize
from waymark.sources.tables import AppendLog, KeyedTable, SnapshotTable
from waymark.streaming.runs import process_available_batches

_EVENT_SCHEMA = "doc_id bigint, type string, created_at timestamp_ntz"
_ACTIVITY_SCHEMA = "sales_stage_id bigint, created_at timestamp_ntz, signs boolean"
_TURNAROUND_SCHEMA = "doc_id bigint, submitted_at timestamp_ntz, decision string, decided_at timestamp_ntz"
_INACTIVITY_SCHEMA = (
    "sales_stage_id bigint, quiet_since timestamp_ntz, resumed_at timestamp_ntz"
)


def track_review_turnaround(
    sources: Sources, target: str, within_days: int = 14
) -> DataFrame:
    """Incrementally match each submission to the first decision on its document within ``within_days``, if any."""
    spark = sources.spark
    log = AppendLog(spark, f"{target}/events", _EVENT_SCHEMA, sort_by="doc_id")
    turnaround_table = KeyedTable(
        spark, f"{target}/pairs", _TURNAROUND_SCHEMA, ["doc_id", "submitted_at"]
    )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        turnaround_table.upsert(
            match_submissions_to_decisions(
                _append_and_read_history(log, events, batch_id), within_days
            ),
            batch_id,
        )

    reviews = sources.stream("crm_status").filter(
        col("type").isin(SUBMISSION, APPROVAL, REJECTION)
    )
    process_available_batches(
        reviews.select("doc_id", "type", "created_at").dropna(), target, process_batch
    )
    return turnaround_table.read()


def track_stalled_leads(
    sources: Sources,
    target: str,
    now: datetime,
    quiet_days: int = 14,
    rules: CycleRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish to ``target/alerts`` every period in which an unsigned lead was inactive for more than ``quiet_days``.

    Ongoing inactivity is measured up to ``now``, so it can trigger an alert without any new events.
    """
    sources.check(*LEAD_TABLES)
    spark = sources.spark
    lead_key = "sales_stage_id"
    log = AppendLog(spark, f"{target}/activity", _ACTIVITY_SCHEMA, sort_by=lead_key)
    gaps_table = KeyedTable(
        spark,
        f"{target}/silences",
        _INACTIVITY_SCHEMA,
        [lead_key, "quiet_since"],
        sort_by=lead_key,
    )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        docs = prune_by_keys(
            sources["crm_docs"].select("doc_id", "stage_id", "doc_type"),
            events,
            "doc_id",
        )
        leads = find_leads_in_batch(
            prune_by_keys(sources["crm_stages"], docs, "stage_id"), sources, rules
        )
        lead_docs = semi_join(
            docs.withColumnRenamed("stage_id", lead_key), leads, lead_key
        )
        is_signing = (col("doc_type") == "signing") & (col("type") == APPROVAL)
        activity = lookup_join(events, lead_docs, ["doc_id"], "inner").withColumn(
            "signs", is_signing.eqNullSafe(True)
        )
        history = _append_and_read_history(
            log, activity.select(lead_key, "created_at", "signs"), batch_id
        )
        gaps_table.upsert(
            find_unsigned_lead_inactivity(history, quiet_days),
            batch_id,
            gaps_table.seek(log.added([batch_id]), batch_id - 1),
        )

    events = (
        sources.stream("crm_status")
        .filter("doc_id IS NOT NULL")
        .select("doc_id", "type", "created_at")
    )
    process_available_batches(events, target, process_batch)
    inactive_until = coalesce("resumed_at", timestamp_literal(now))
    alerts = gaps_table.read().filter(
        inactive_until > col("quiet_since") + days(quiet_days)
    )
    return SnapshotTable(spark, f"{target}/alerts").replace(alerts)


def match_submissions_to_decisions(events: DataFrame, within_days: int) -> DataFrame:
    """Match each distinct submission to the first decision at or after it, or null if none is within ``within_days``."""
    is_submission = col("type") == SUBMISSION
    submissions = (
        events.filter(is_submission)
        .selectExpr("doc_id", "created_at AS submitted_at")
        .distinct()
    )
    # Timestamp ties resolve to the approval, because its name sorts first.
    decisions = events.filter(~is_submission).selectExpr(
        "doc_id", "created_at AS decided_at", "type AS decision"
    )
    joined = asof_join_forward(
        submissions,
        decisions.distinct(),
        ["doc_id"],
        "submitted_at",
        "decided_at",
        strict=False,
        profile=events,
    )
    is_within_window = col("decided_at") <= col("submitted_at") + days(within_days)
    decision_columns = (
        when(is_within_window, col(name)).alias(name)
        for name in ("decision", "decided_at")
    )
    return joined.select(*submissions.columns, *decision_columns)


def find_unsigned_lead_inactivity(activity: DataFrame, quiet_days: int) -> DataFrame:
    """Return the activity gaps of unsigned leads that lasted more than ``quiet_days`` or are still open."""
    by_timestamp = activity.groupBy(
        "sales_stage_id", col("created_at").alias("quiet_since")
    )
    gaps = running(
        by_timestamp.agg(bool_or("signs").alias("signs")),
        ["sales_stage_id"],
        ["quiet_since"],
        activity,
        signed=max_before(col("signs")),
        resumed_at=min_after(col("quiet_since")),
    )
    is_unsigned = expr("NOT signs AND signed IS NOT TRUE")
    exceeds_threshold = col("resumed_at") > col("quiet_since") + days(quiet_days)
    inactive_periods = gaps.filter(
        is_unsigned & (exceeds_threshold | col("resumed_at").isNull())
    )
    return inactive_periods.select("sales_stage_id", "quiet_since", "resumed_at")


def _append_and_read_history(
    log: AppendLog, batch: DataFrame, batch_id: int
) -> DataFrame:
    """Append the deduplicated batch to the log and return it together with the earlier rows for its keys."""
    appended = log.append(batch.distinct(), batch_id)
    return (
        appended.union(materialize(log.seek(appended, batch_id - 1)))
        if batch_id
        else appended
    )
