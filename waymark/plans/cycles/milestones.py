"""Derive milestone timestamps and attributes from each stage's approved documents."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    expr,
    greatest,
    length,
    lit,
    repeat,
    size,
    sort_array,
    transform,
    trim,
    try_multiply,
    when,
)

from waymark.functions.json_values import may_contain, get_object_field, parse_object
from waymark.functions.times import to_local_time
from waymark.operators.skew import ProfileLike, lookup_join, semi_join
from waymark.plans.cycles.rules import (
    STATUSES_BY_EVENT_TYPE,
    APPROVAL,
    DELIVERY_DOCUMENTS,
    INTEREST_KEY,
    MILESTONE_DOCUMENTS,
    PROPOSAL_KEY,
    NOT_INTERESTED_VALUE,
    SHARED_MILESTONES,
    CycleRules,
)

# Documents marked as not interested are grouped separately, so a sales stage has up to two groups.
SALES_GROUP_KEYS = ["sales_stage_id", "new_has_interest"]

_ID_SEPARATOR = ", "


def get_lead_customer_approvals(
    status: DataFrame, leads: DataFrame, rules: CycleRules, profile: ProfileLike = None
) -> DataFrame:
    """Return ``doc_id`` and local ``approved_at`` for the approval events of customers who have a lead."""
    approvals = status.filter((col("type") == APPROVAL) & col("doc_id").isNotNull())
    customers = leads.select("macro_id").distinct()
    matched = lookup_join(
        approvals.select("macro_id", "doc_id", "created_at"),
        customers,
        ["macro_id"],
        "inner",
        profile,
    )
    return matched.select(
        "doc_id", to_local_time("created_at", rules.time_zone).alias("approved_at")
    )


def get_first_approvals(
    status: DataFrame, leads: DataFrame, rules: CycleRules, profile: ProfileLike = None
) -> DataFrame:
    """Return each document's first approval time. Later approvals are resubmissions and are ignored."""
    approvals = get_lead_customer_approvals(status, leads, rules, profile)
    return approvals.groupBy("doc_id").agg(
        F.min("approved_at").alias("doc_approved_date")
    )


def get_latest_status_events(status: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the type and timestamp of each document's latest status-setting event, plus ``extra_aggs``."""
    # Scalar max() allows a hash aggregate on the largest table; max() over a struct would force a sort.
    last_at_by_type = {
        event: F.max(when(col("type") == event, col("created_at")))
        for event in STATUSES_BY_EVENT_TYPE
    }
    last_at = greatest(*last_at_by_type.values())
    last_type = coalesce(
        *(
            when(last_at_by_type[event] == last_at, event)
            for event in STATUSES_BY_EVENT_TYPE
        )
    )
    return status.groupBy("doc_id").agg(
        last_type.alias("last_event_type"), last_at.alias("last_event_at"), *extra_aggs
    )


def get_approved_documents(
    docs: DataFrame,
    stages: DataFrame,
    approvals: DataFrame,
    rules: CycleRules,
    profile: ProfileLike = None,
) -> DataFrame:
    """Return the approved milestone documents of ``stages``, which must have ``stage_id`` and ``is_lead`` columns.

    JSON is parsed only for leads. Payloads that cannot contain either value of interest are nulled before the join.
    """
    milestone_docs = docs.filter(
        col("doc_type").isin(*MILESTONE_DOCUMENTS, *DELIVERY_DOCUMENTS)
    ).select(
        "doc_id",
        "stage_id",
        "doc_type",
        when(col("doc_type") == "callReport", col("status")).alias(
            "call_report_status"
        ),
        (col("name") == rules.termination_name).alias("terminates"),
        when(
            may_contain("data", PROPOSAL_KEY, NOT_INTERESTED_VALUE), col("data")
        ).alias("data"),
    )
    parsed = when(
        col("is_lead"), parse_object("data", [INTEREST_KEY], verbatim=[PROPOSAL_KEY])
    )
    fields = {
        # Staff always record a refusal but often omit a positive response, so anything else counts as interest.
        "new_has_interest": ~get_object_field("data", INTEREST_KEY).eqNullSafe(
            NOT_INTERESTED_VALUE
        ),
        "proposal_id": trim(get_object_field("data", PROPOSAL_KEY)),
    }
    stage_docs = (
        lookup_join(milestone_docs, stages, ["stage_id"], "inner", profile)
        .withColumn("data", parsed)
        .withColumns(fields)
    )
    return stage_docs.drop("data").join(approvals, "doc_id").drop("doc_id")


def aggregate_sales_milestones(documents: DataFrame) -> DataFrame:
    """Return the five document milestone timestamps for each sales group with an approved document."""
    return (
        _get_sales_documents(documents)
        .groupBy(*SALES_GROUP_KEYS)
        .agg(*_first_approval_aggregates(MILESTONE_DOCUMENTS))
    )


def with_paperwork(groups: DataFrame, documents: DataFrame) -> DataFrame:
    """Add each sales group's call report status and referenced ``proposals`` to leads with ``SALES_GROUP_KEYS``.

    ``proposals`` is a sorted array of each distinct ``proposal_id`` with its ``count``. ``new_proposal_id``
    concatenates the ids, repeating each reference once per combination of the lead's requests and accounts. Building
    that single string is the only step that must collect a group's distinct ids in one task.
    """
    proposal_counts = (
        _get_sales_documents(documents)
        .filter("proposal_id IS NOT NULL OR call_report_status IS NOT NULL")
        .groupBy(*SALES_GROUP_KEYS, "proposal_id")
        .agg(
            count("*").alias("count"),
            F.min("call_report_status").alias("call_report_status"),
        )
    )
    enriched = _with_group_aggregates(
        groups,
        proposal_counts,
        proposals="collect_list(if(proposal_id IS NULL, NULL, struct(proposal_id, count)))",
        new_creport_current_status="min(call_report_status)",
    )

    def repeat_id(proposal: Column) -> Column:
        extra_copies = (proposal["count"] * col("requests") * col("accounts") - 1).cast(
            "int"
        )
        return concat(
            proposal.proposal_id,
            repeat(concat(lit(_ID_SEPARATOR), proposal.proposal_id), extra_copies),
        )

    concatenated_ids = when(
        size("proposals") > 0,
        array_join(transform("proposals", repeat_id), _ID_SEPARATOR),
    )
    return enriched.withColumn("proposals", sort_array("proposals")).withColumn(
        "new_proposal_id", concatenated_ids
    )


def find_contract_candidates(
    leads: DataFrame, documents: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Return the proposal-referencing documents of the sales groups that could match a contract.

    A group can match only if its ``new_proposal_id`` has the same length as a proposal id in the customer's
    contracts. The length is computed from aggregates without building the string.
    """
    proposal_docs = _get_sales_documents(documents).filter("proposal_id IS NOT NULL")
    base_lengths = proposal_docs.groupBy(*SALES_GROUP_KEYS).agg(
        F.sum(length("proposal_id") + len(_ID_SEPARATOR)).alias("length")
    )
    total_length = try_multiply("length", col("requests") * col("accounts")) - len(
        _ID_SEPARATOR
    )
    groups = base_lengths.join(leads, "sales_stage_id").select(
        *SALES_GROUP_KEYS, "macro_id", total_length.alias("length")
    )
    proposal_id_lengths = contracts.select(
        "macro_id", length("proposal_id").cast("bigint").alias("length")
    ).distinct()
    candidates = lookup_join(
        groups, proposal_id_lengths, ["macro_id", "length"], "left_semi"
    ).select(*SALES_GROUP_KEYS)
    return semi_join(proposal_docs, candidates, *SALES_GROUP_KEYS).withColumnRenamed(
        "sales_stage_id", "stage_id"
    )


def with_proposal_size(
    groups: DataFrame,
    documents: DataFrame,
    proposals: DataFrame,
    profile: ProfileLike = None,
) -> DataFrame:
    """Add the minimum size among each sales group's referenced proposals to rows with ``SALES_GROUP_KEYS``."""
    proposal_refs = (
        _get_sales_documents(documents)
        .select(*SALES_GROUP_KEYS, "proposal_id")
        .filter("proposal_id IS NOT NULL")
    )
    proposal_sizes = lookup_join(
        proposal_refs, proposals, ["proposal_id"], "inner", profile
    )
    return _with_group_aggregates(
        groups, proposal_sizes, new_proposal_attributes="min(attributes)"
    )


def aggregate_delivery_milestones(documents: DataFrame) -> DataFrame:
    """Return schedule, validation, completion and termination times per stage with an approved delivery document."""
    termination_date = F.min(when(col("terminates"), col("doc_approved_date"))).alias(
        "new_termination_date"
    )
    return (
        documents.filter(~col("is_lead") & col("doc_type").isin(*DELIVERY_DOCUMENTS))
        .groupBy(col("stage_id").alias("delivery_stage_id"))
        .agg(*_first_approval_aggregates(SHARED_MILESTONES), termination_date)
    )


def _get_sales_documents(documents: DataFrame) -> DataFrame:
    lead_docs = documents.filter(
        col("is_lead") & col("doc_type").isin(*MILESTONE_DOCUMENTS)
    )
    return lead_docs.withColumnRenamed("stage_id", "sales_stage_id")


def _with_group_aggregates(
    groups: DataFrame, documents: DataFrame, **aggregates: str
) -> DataFrame:
    """Add SQL aggregates over each group's documents.

    A stage's two groups are pivoted into one row so that the join can reuse the timeline's existing partitioning.
    """
    stage_aggregates = documents.groupBy("sales_stage_id").agg(
        *(
            expr(
                f"{aggregate} FILTER (WHERE new_has_interest = {interest}) AS {name}_if_{interest}"
            )
            for name, aggregate in aggregates.items()
            for interest in ("true", "false")
        )
    )
    group_exprs = (
        f"if(new_has_interest, {name}_if_true, {name}_if_false) AS {name}"
        for name in aggregates
    )
    return groups.join(stage_aggregates, "sales_stage_id", "left").selectExpr(
        *groups.columns, *group_exprs
    )


def _first_approval_aggregates(doc_types: Iterable[str]) -> list[Column]:
    return [
        F.min(when(col("doc_type") == doc_type, col("doc_approved_date"))).alias(
            MILESTONE_DOCUMENTS[doc_type]
        )
        for doc_type in doc_types
    ]
