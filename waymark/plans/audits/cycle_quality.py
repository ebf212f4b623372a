"""Audits of cases where the cycle model's rules infer, drop or duplicate data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from waymark.functions.times import days, days_between, quarter_start
from waymark.operators.running import max_before, running
from waymark.operators.skew import lookup_join
from waymark.operators.temporal import aggregate_interval_events
from waymark.plans.cycles.milestones import SALES_GROUP_KEYS
from waymark.plans.cycles.rules import SHARED_MILESTONES
from waymark.sources.scratch import materialize


def find_proposal_issues(
    sales_groups: DataFrame, proposals: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Return signed sales groups that do not map to exactly one known proposal and one contract, with the reason."""
    signed_groups = sales_groups.filter("new_signing_date IS NOT NULL").select(
        *SALES_GROUP_KEYS,
        "macro_id",
        "new_proposal_id",
        array_min("proposals.proposal_id").alias("smallest_id"),
        array_max("proposals.proposal_id").alias("proposal_id"),
        expr("array_max(proposals.count) * requests * accounts").alias("listed"),
    )
    signed_groups = materialize(signed_groups)
    known_proposals = proposals.select("proposal_id", lit(True).alias("known"))
    contract_counts = contracts.groupBy("macro_id", "proposal_id").agg(
        count("*").alias("contracts")
    )
    joined = lookup_join(signed_groups, known_proposals, ["proposal_id"])
    joined = lookup_join(
        joined, contract_counts, ["macro_id", "proposal_id"], profile=signed_groups
    )
    problem = expr("""CASE
            WHEN coalesce(proposal_id, '') = '' THEN 'no_id'
            WHEN smallest_id != proposal_id THEN 'several_ids'
            WHEN listed > 1 THEN 'repeated_id'
            WHEN known IS NULL THEN 'unknown_proposal'
            WHEN contracts IS NULL THEN 'no_contract'
            WHEN contracts > 1 THEN 'several_contracts'
        END""")
    return joined.select(
        *SALES_GROUP_KEYS, "new_proposal_id", problem.alias("problem")
    ).dropna(subset="problem")


def audit_delivery_stages(
    links: DataFrame, delivery_milestones: DataFrame, timeline: DataFrame
) -> DataFrame:
    """Report whether each delivery stage appears in its cycle, and how many milestones are lost if it is superseded."""
    milestone_cols = [
        name for name in delivery_milestones.columns if name != "delivery_stage_id"
    ]
    cycles = timeline.select(
        "sales_stage_id", struct("delivery_stage_id", *milestone_cols).alias("shown")
    )
    stages = links.select("delivery_stage_id", "sales_stage_id").join(
        delivery_milestones.select(
            "delivery_stage_id", struct(*milestone_cols).alias("own")
        ),
        "delivery_stage_id",
        "left",
    )
    outcome = expr("""CASE
            WHEN sales_stage_id IS NULL THEN 'no_earlier_lead'
            WHEN own IS NULL THEN 'no_approved_document'
            WHEN shown.delivery_stage_id = delivery_stage_id THEN 'reported'
            ELSE 'superseded'
        END""")
    hidden_count = sum(
        expr(f"int(own.{name} IS NOT NULL AND shown.{name} IS NULL)")
        for name in milestone_cols
    )
    return lookup_join(stages, cycles, ["sales_stage_id"], profile=links).select(
        "delivery_stage_id",
        "sales_stage_id",
        outcome.alias("outcome"),
        when(outcome == "superseded", hidden_count)
        .otherwise(0)
        .alias("hidden_milestones"),
    )


def find_ambiguous_links(
    delivery_stages: DataFrame, leads: DataFrame, within_days: int
) -> DataFrame:
    """Return delivery stages whose customer has multiple leads in the lookback window, with the latest two leads."""
    lead_cols = ["sales_creation_date", "sales_stage_id"]
    leads_with_previous = running(
        leads.select("macro_id", *lead_cols),
        ["macro_id"],
        lead_cols,
        runner_up=max_before(struct(*lead_cols)),
    )
    lead_counts = aggregate_interval_events(
        delivery_stages.withColumn(
            "window_start", col("delivery_creation_date") - days(within_days)
        ),
        leads_with_previous,
        ["macro_id"],
        "window_start",
        "delivery_creation_date",
        "sales_creation_date",
        include_start=True,
    )
    return lead_counts.filter("events >= 2").selectExpr(
        "delivery_stage_id",
        "last.sales_stage_id",
        "last.runner_up.sales_stage_id AS runner_up_stage_id",
        "events AS candidates",
        "last.sales_creation_date = last.runner_up.sales_creation_date AS tied",
    )


def find_shared_deliveries(timeline: DataFrame) -> DataFrame:
    """Return delivery visits attributed to multiple cycles. The most recently signed cycle is the likely match."""
    return (
        timeline.filter("delivery_start IS NOT NULL")
        .groupBy("main_id", "delivery_start")
        .agg(
            count("*").alias("cycles"),
            count_if(col("new_validation_date").isNull()).alias("unvalidated_cycles"),
            max_by(
                "sales_stage_id", struct("new_signing_date", "sales_stage_id")
            ).alias("likely_stage_id"),
        )
        .filter("cycles > 1")
    )


def summarise_milestone_conflicts(timeline: DataFrame) -> DataFrame:
    """Summarise per quarter which stages record each shared milestone, and the mean gap in days when both do."""
    milestone_structs = (
        struct(
            lit(name).alias("milestone"),
            col(f"sales_{name}").alias("in_sales"),
            col(f"delivery_{name}").alias("in_delivery"),
        )
        for name in SHARED_MILESTONES
    )
    in_sales = col("in_sales").isNotNull()
    in_delivery = col("in_delivery").isNotNull()
    gap_days = F.abs(days_between("in_sales", "in_delivery"))
    return (
        timeline.select(
            quarter_start("sales_creation_date").alias("cohort_quarter"),
            inline(array(*milestone_structs)),
        )
        .groupBy("cohort_quarter", "milestone")
        .agg(
            count_if(~in_sales & ~in_delivery).alias("unrecorded"),
            count_if(in_sales & ~in_delivery).alias("sales_only"),
            count_if(~in_sales & in_delivery).alias("delivery_only"),
            count_if(gap_days == 0).alias("both_same_day"),
            count_if(gap_days > 0).alias("both_different_days"),
            avg(gap_days).alias("mean_gap_days"),
        )
    )
