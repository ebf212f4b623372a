"""Document review metrics derived from the event log. All timestamps are UTC."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    element_at,
    expr,
    lit,
    percentile_approx,
    struct,
    when,
)

from waymark.functions.times import interval_to_hours, month_start, quarter_start
from waymark.operators.running import max_before, running
from waymark.plans.cycles.rules import (
    APPROVAL,
    MILESTONE_DOCUMENTS,
    REJECTION,
    REVIEW,
    SUBMISSION,
)

# Tie-break order for a document's events that share a timestamp.
REVIEW_EVENTS = (SUBMISSION, REVIEW, REJECTION, APPROVAL)


def doc_type_or_unknown() -> Column:
    """Return ``doc_type`` with nulls replaced by ``unknown`` for reporting."""
    return coalesce("doc_type", lit("unknown")).alias("doc_type")


def summarise_reapprovals(docs: DataFrame, status: DataFrame) -> DataFrame:
    """Count reapproved milestone documents and summarise the delay from first to last approval."""
    approval_times = (
        status.filter(col("type") == APPROVAL)
        .groupBy("doc_id")
        .agg(
            F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")
        )
    )
    delay_hours = when(
        col("last_at") > col("first_at"), interval_to_hours(expr("last_at - first_at"))
    )
    return (
        docs.filter(col("doc_type").isin(*MILESTONE_DOCUMENTS))
        .join(approval_times, "doc_id")
        .groupBy("doc_type", month_start("first_at").alias("approval_month"))
        .agg(
            count("*").alias("documents"),
            count(delay_hours).alias("reapproved"),
            avg(delay_hours).alias("mean_shift_hours"),
            F.max(delay_hours).alias("max_shift_hours"),
        )
    )


def transitions(docs: DataFrame, status: DataFrame) -> DataFrame:
    """Compute the count and mean duration of transitions between consecutive review events, per document type."""
    event_types = lit(list(REVIEW_EVENTS))
    events = status.filter(
        col("type").isin(*REVIEW_EVENTS) & col("doc_id").isNotNull()
    ).select(
        "doc_id",
        "created_at",
        array_position(event_types, col("type")).cast("int").alias("kind"),
    )
    order_by = ["created_at", "kind"]
    event_pairs = running(
        events.distinct(),
        ["doc_id"],
        order_by,
        events,
        previous=max_before(struct(*order_by)),
    )
    # Pre-aggregating leaves at most 16 rows per document, so the join has no hot keys.
    per_document = (
        event_pairs.filter("previous IS NOT NULL")
        .groupBy("doc_id", col("previous.kind").alias("from_kind"), "kind")
        .agg(
            count("*").alias("steps"),
            interval_to_hours(expr("sum(created_at - previous.created_at)")).alias(
                "hours"
            ),
        )
    )
    return (
        per_document.join(docs, "doc_id")
        .groupBy(
            doc_type_or_unknown(),
            element_at(event_types, col("from_kind")).alias("from_type"),
            element_at(event_types, col("kind")).alias("to_type"),
        )
        .agg(
            F.sum("steps").alias("transitions"),
            count("*").alias("documents"),
            (F.sum("hours") / F.sum("steps")).alias("mean_hours"),
        )
    )


def estimate_approval_wait_percentiles(
    docs: DataFrame, status: DataFrame, rank_error: float
) -> DataFrame:
    """Estimate percentiles of hours from first submission to first approval, to within ``rank_error`` in rank."""
    first_event_aggs = (
        F.min(when(col("type") == event, col("created_at"))).alias(name)
        for name, event in (("submitted_at", SUBMISSION), ("approved_at", APPROVAL))
    )
    first_event_times = (
        status.filter(col("type").isin(SUBMISSION, APPROVAL))
        .groupBy("doc_id")
        .agg(*first_event_aggs)
    )
    quantiles = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    wait_hours = interval_to_hours(expr("approved_at - submitted_at"))
    percentiles = percentile_approx(
        wait_hours, list(quantiles.values()), accuracy=int(1 / rank_error)
    )
    return (
        first_event_times.filter("approved_at >= submitted_at")
        .join(docs, "doc_id")
        .groupBy(
            doc_type_or_unknown(),
            quarter_start("approved_at").alias("approval_quarter"),
        )
        .agg(
            count("*").alias("documents"),
            *(percentiles[index].alias(name) for index, name in enumerate(quantiles))
        )
    )
