"""Queries for the cycle table and its intermediate results, run against a directory of source tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from waymark.operators.skew import lookup_join
from waymark.plans.cycles import attributes, leads, timeline
from waymark.plans.cycles.as_of import publish_cycle_table_as_of
from waymark.plans.cycles.feed import publish_cycle_changes
from waymark.plans.cycles.migration import migrate_to_unified_stages
from waymark.plans.cycles.model import Cycles
from waymark.plans.cycles.publish import publish_cycle_table
from waymark.plans.cycles.refresh import CycleStore
from waymark.plans.cycles.rules import DEFAULT_RULES, CycleRules
from waymark.sources.catalog import Sources
from waymark.sources.scratch import new_scratch_folder


def cycle_table(
    spark: SparkSession, data_dir: str, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Publish and return one row per product cycle with its milestones, contracts, sizes and flags."""
    return publish_cycle_table(
        Sources.in_folder(spark, data_dir), new_scratch_folder(spark), rules
    )


def cycle_table_refresh(
    spark: SparkSession,
    data_dir: str,
    load_ends: Sequence[datetime] = (datetime(2022, 12, 1), datetime(2023, 1, 1)),
    rules: CycleRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the cycle table from an initial load, refresh it incrementally, and label each row's change type."""
    store = CycleStore(spark, new_scratch_folder(spark), rules)
    store.refresh(Sources.in_folder(spark, data_dir), *load_ends, None)
    return store.changes_since(load_ends[0])


def cycle_table_as_of(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2022, 7, 1),
    rules: CycleRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the point-in-time cycle table as of ``cutoff``, for backtesting reports and models."""
    return publish_cycle_table_as_of(
        Sources.in_folder(spark, data_dir), new_scratch_folder(spark), cutoff, rules
    )


def cycle_change_feed(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (
        datetime(2022, 12, 1),
        datetime(2022, 12, 2),
        datetime(2023, 1, 1),
    ),
    rules: CycleRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the cycles inserted, updated or deleted by each load, covering changes in all nine sources."""
    return publish_cycle_changes(
        Sources.in_folder(spark, data_dir), new_scratch_folder(spark), cutoffs, rules
    )


def unified_stage_migration(
    spark: SparkSession, data_dir: str, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Return each document's migration outcome when a cycle's sales and delivery stages are merged."""
    return migrate_to_unified_stages(
        Sources.in_folder(spark, data_dir), new_scratch_folder(spark), rules
    )


def product_leads(
    spark: SparkSession, data_dir: str, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Return the product's sales stages, with one row per customer account and request in the stage."""
    cycles = Cycles.in_folder(spark, data_dir, rules)
    return leads.explode_lead_requests(cycles.leads, cycles.sources["crm_main"])


def first_approvals(
    spark: SparkSession, data_dir: str, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Return each document's first approval time, in local time, for customers with a lead."""
    return Cycles.in_folder(spark, data_dir, rules).approvals


def sales_milestones(
    spark: SparkSession, data_dir: str, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Return the milestone times, proposals and customer interest from each lead's approved documents."""
    return Cycles.in_folder(spark, data_dir, rules).sales_milestones


def delivery_stage_links(
    spark: SparkSession, data_dir: str, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Link every delivery stage to the same customer's latest preceding lead."""
    return Cycles.in_folder(spark, data_dir, rules).links


def exclusive_stage_matching(
    spark: SparkSession, data_dir: str, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Match delivery stages to leads one-to-one, so that overlapping products do not share a stage."""
    cycles = Cycles.in_folder(spark, data_dir, rules)
    return leads.link_one_to_one(cycles.delivery_stages, cycles.leads)


def delivery_milestones(
    spark: SparkSession, data_dir: str, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Return the schedule, validation, completion and termination times of each linked delivery stage."""
    return Cycles.in_folder(spark, data_dir, rules).delivery_milestones


def previous_attributes(
    spark: SparkSession, data_dir: str, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Return each project's contract and size before its latest lead, as used in the cycle table."""
    return Cycles.in_folder(spark, data_dir, rules).previous_attributes


def previous_attributes_per_cycle(
    spark: SparkSession, data_dir: str, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Return the contract and size as of each cycle's start, flagging differences from the per-project values."""
    cycles = Cycles.in_folder(spark, data_dir, rules)
    accounts = leads.join_lead_accounts(cycles.leads, cycles.sources["crm_main"])
    history = cycles.sources["crm_project_history"]
    return attributes.get_previous_contract_per_cycle(
        history, accounts, cycles.previous_attributes, rules
    )


def design_attributes(
    spark: SparkSession, data_dir: str, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Return the exact size from each of a lead's design documents, converted to the project history's unit."""
    cycles = Cycles.in_folder(spark, data_dir, rules)
    designs = attributes.extract_design_sizes(cycles.sources["crm_docs"], rules)
    lead_ids = cycles.leads.select("sales_stage_id")
    return lookup_join(designs, lead_ids, ["sales_stage_id"], "inner").select(
        designs.columns
    )


def cycle_timeline(
    spark: SparkSession, data_dir: str, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Return the six milestones of each cycle."""
    return Cycles.in_folder(spark, data_dir, rules).timeline.select(
        *timeline.TIMELINE_COLUMNS
    )


def cycle_delivery_visits(
    spark: SparkSession, data_dir: str, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Count product deliveries between each cycle's signing and validation, with the first and last visit times."""
    cycles = Cycles.in_folder(spark, data_dir, rules)
    return timeline.count_visits(cycles.timeline, cycles.visits, cycles.likely_accounts)
