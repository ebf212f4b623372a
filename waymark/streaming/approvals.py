"""Approval and milestone tables, updated incrementally from the event log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, to_date, when

from waymark.functions.times import to_local_time
from waymark.operators.skew import lookup_join, prune_by_keys
from waymark.plans.cycles.leads import find_leads_in_batch
from waymark.plans.cycles.milestones import get_lead_customer_approvals
from waymark.plans.cycles.model import LEAD_TABLES
from waymark.plans.cycles.rules import APPROVAL, DEFAULT_RULES, CycleRules
from waymark.plans.process.reviews import doc_type_or_unknown
from waymark.sources.catalog import Sources
from waymark.sources.scratch import materialize
from waymark.sources.tables import KeyedTable
from waymark.streaming.runs import DistinctCounts, process_available_batches, merge_into

# Maps each milestone document type to its column in the stage progress table, in process order.
BOARD_COLUMNS = {
    "callReport": "call_report_at",
    "signing": "signing_at",
    "schedule": "schedule_at",
    "validation": "validation_at",
    "completion": "completion_at",
}

_APPROVAL_RANGE_SCHEMA = (
    "doc_id bigint, doc_approved_date timestamp_ntz, last_approved_date timestamp_ntz"
)
_BOARD_TIMES = ", ".join(f"{column} timestamp_ntz" for column in BOARD_COLUMNS.values())
_BOARD_SCHEMA = (
    f"stage_id bigint, stage_type string, {_BOARD_TIMES}, furthest_doc_type string"
)


def track_first_approvals(
    sources: Sources, target: str, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Track each document's first and last approval, in local time, for customers who have a lead."""
    sources.check(*LEAD_TABLES)
    approval_ranges = KeyedTable(
        sources.spark, target, _APPROVAL_RANGE_SCHEMA, ["doc_id"], sort_by="doc_id"
    )
    aggregations = {"doc_approved_date": F.min, "last_approved_date": F.max}

    def aggregate_approvals(df: DataFrame) -> DataFrame:
        return df.groupBy("doc_id").agg(
            *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
        )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        leads = find_leads_in_batch(
            prune_by_keys(sources["crm_stages"], events, "macro_id"), sources, rules
        )
        approvals = get_lead_customer_approvals(events, leads, rules)
        updates = approvals.withColumns(dict.fromkeys(aggregations, col("approved_at")))
        merge_into(approval_ranges, updates, batch_id, aggregate_approvals)

    process_available_batches(
        sources.stream("crm_status").filter(col("type") == APPROVAL).drop("loaded_at"),
        target,
        process_batch,
    )
    return approval_ranges.read()


def track_stage_progress(
    sources: Sources, target: str, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Track the milestone timestamps and furthest milestone reached for each sales and delivery stage."""
    sources.check("crm_stages", "crm_docs")
    progress_table = KeyedTable(
        sources.spark, target, _BOARD_SCHEMA, ["stage_id"], sort_by="stage_id"
    )
    stages = sources["crm_stages"].filter(
        col("type").isin(rules.sales_stage_type, rules.delivery_stage_type)
    )
    stages = stages.selectExpr("stage_id", "type AS stage_type")
    docs = (
        sources["crm_docs"]
        .filter(col("doc_type").isin(*BOARD_COLUMNS))
        .select("doc_id", "stage_id", "doc_type")
    )

    def aggregate_milestones(df: DataFrame) -> DataFrame:
        min_times = (F.min(column).alias(column) for column in BOARD_COLUMNS.values())
        reached = (
            when(col(column).isNotNull(), doc_type)
            for doc_type, column in reversed(BOARD_COLUMNS.items())
        )
        return (
            df.groupBy("stage_id", "stage_type")
            .agg(*min_times)
            .withColumn("furthest_doc_type", coalesce(*reached))
        )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        # Aggregate to one row per document before joining, since a hot key can have many events.
        approvals = events.groupBy("doc_id").agg(
            F.min(to_local_time("created_at", rules.time_zone)).alias("approved_at")
        )
        approved_docs = materialize(
            approvals.join(prune_by_keys(docs, events, "doc_id"), "doc_id")
        )
        stage_docs = lookup_join(
            approved_docs,
            prune_by_keys(stages, approved_docs, "stage_id"),
            ["stage_id"],
            "inner",
        )
        milestone_times = {
            name: when(col("doc_type") == doc_type, col("approved_at"))
            for doc_type, name in BOARD_COLUMNS.items()
        }
        merge_into(
            progress_table,
            stage_docs.withColumns(milestone_times),
            batch_id,
            aggregate_milestones,
        )

    process_available_batches(
        _filter_approvals(sources.stream("crm_status")), target, process_batch
    )
    return progress_table.read()


def track_daily_approvals(
    sources: Sources, target: str, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Track the number of distinct approvals per local date and document type."""
    sources.check("crm_docs")
    counts = DistinctCounts(
        sources.spark,
        target,
        group="approval_date date, doc_type string",
        member="doc_id bigint, created_at timestamp_ntz",
        count="approvals",
    )
    doc_types = sources["crm_docs"].select("doc_id", "doc_type")

    def process_batch(approvals: DataFrame, batch_id: int) -> None:
        enriched = lookup_join(
            approvals.distinct(),
            prune_by_keys(doc_types, approvals, "doc_id"),
            ["doc_id"],
            profile=approvals,
        )
        approval_date = to_date(to_local_time("created_at", rules.time_zone)).alias(
            "approval_date"
        )
        counts.add(
            enriched.select(
                approval_date, doc_type_or_unknown(), "doc_id", "created_at"
            ),
            batch_id,
        )

    process_available_batches(
        _filter_approvals(sources.stream("crm_status")), target, process_batch
    )
    return counts.table.read()


def _filter_approvals(events: DataFrame) -> DataFrame:
    return (
        events.filter(col("type") == APPROVAL).select("doc_id", "created_at").dropna()
    )
