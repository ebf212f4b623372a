"""Entry points that run the customer reports against a directory of source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from waymark.operators.graphs import group_by_shared_values
from waymark.plans.customers import activity, history, needs, sales
from waymark.plans.cycles.model import Cycles
from waymark.plans.cycles.rules import DEFAULT_RULES, CycleRules
from waymark.sources.catalog import Sources
from waymark.sources.scratch import materialize


def needs_by_segment(
    spark: SparkSession, data_dir: str, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Report incremental product needs per year by customer segment and channel, with subtotals."""
    cycles = Cycles.in_folder(spark, data_dir, rules)
    cycle_sizes = cycles.with_sizes(
        cycles.timeline.select(
            "sales_stage_id", "main_id", "macro_id", "sales_creation_date"
        )
    )
    cycle_needs = cycle_sizes.select(
        "macro_id", "sales_creation_date", "incremental_needs"
    ).dropna()
    return needs.aggregate_incremental_needs(
        materialize(cycles.with_traits(cycle_needs, "segment", "channel"))
    )


def proposal_design_gap(
    spark: SparkSession, data_dir: str, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Report the size difference between the delivered design and the signed proposal, by signing month."""
    cycles = Cycles.in_folder(spark, data_dir, rules)
    return needs.compute_design_size_gaps(
        cycles.with_design_size(cycles.with_proposal_size(cycles.timeline))
    )


def owner_scorecard(
    spark: SparkSession, data_dir: str, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Compare sales owners per year on signed, completed and terminated cycles, time to sign and size sold."""
    cycles = Cycles.in_folder(spark, data_dir, rules)
    enriched_cycles = cycles.with_contract(
        cycles.with_sizes(cycles.with_contracted_proposal(cycles.timeline))
    )
    return sales.build_owner_scorecard(
        cycles.with_traits(enriched_cycles, "sales_owner_id")
    )


def product_adoption(
    spark: SparkSession, data_dir: str, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Report adoption among existing customers (leads, buyers and repeat buyers) by segment and first year."""
    cycles = Cycles.in_folder(spark, data_dir, rules)
    sources = cycles.sources
    return sales.compute_product_adoption(
        cycles.timeline,
        sources["crm_main"],
        sources["crm_project_history"],
        sources["crm_macros"],
    )


def repeat_cycles(
    spark: SparkSession, data_dir: str, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Number each customer's cycles, with the days since the previous cycle and the count of prior purchases."""
    cycles = Cycles.in_folder(spark, data_dir, rules)
    return sales.build_cycle_sequence(
        cycles.timeline, profile=cycles.hot("macro_id", "crm_stages")
    )


def project_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the billing log into an SCD Type 2 history of each project's contract and size."""
    return history.build_project_versions(
        Sources.in_folder(spark, data_dir)["crm_project_history"]
    )


def contract_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each contract through the contracts it replaced to its root, at any depth."""
    return history.build_contract_lineage(
        Sources.in_folder(spark, data_dir)["crm_project_history"]
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers that share a payer or project, since their cycles and history are indistinguishable."""
    accounts = Sources.in_folder(spark, data_dir)["crm_main"].filter(
        "macro_id IS NOT NULL"
    )
    return group_by_shared_values(accounts, "macro_id", ["customer_id", "project_id"])


def approx_active_customers(
    spark: SparkSession,
    data_dir: str,
    time_zone: str = DEFAULT_RULES.time_zone,
    spans: Sequence[int] = (1, 7, 28),
) -> DataFrame:
    """Estimate distinct customers with CRM activity per day, over trailing windows of 1, 7 and 28 days by default."""
    return activity.estimate_active_customers(
        Sources.in_folder(spark, data_dir)["crm_status"], time_zone, spans
    )
