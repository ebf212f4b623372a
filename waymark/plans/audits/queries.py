"""Entry points that run the audits against a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from waymark.plans.audits import cycle_quality, source_quality
from waymark.plans.cycles.milestones import aggregate_delivery_milestones
from waymark.plans.cycles.model import Cycles
from waymark.plans.cycles.rules import DEFAULT_RULES, CycleRules
from waymark.sources.catalog import Sources
from waymark.sources.scratch import materialize, new_scratch_folder


def source_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned values in each foreign key column of the CRM tables."""
    return source_quality.build_integrity_report(Sources.in_folder(spark, data_dir))


def source_freshness(
    spark: SparkSession, data_dir: str, late_after_hours: int = 24
) -> DataFrame:
    """Report ingestion lag for stages and events, showing how far back each daily load changes history."""
    return source_quality.compute_load_freshness(
        Sources.in_folder(spark, data_dir), late_after_hours
    )


def json_value_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return documents and customers with unparseable JSON, which the cycle table treats as missing."""
    return source_quality.quarantine_unreadable_json(
        Sources.in_folder(spark, data_dir), new_scratch_folder(spark)
    )


def doc_status_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents whose current status does not match their latest event in the status log."""
    sources = Sources.in_folder(spark, data_dir)
    return source_quality.find_status_mismatches(
        sources["crm_docs"], sources["crm_status"]
    )


def proposal_exceptions(
    spark: SparkSession, data_dir: str, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Return signed sales stages that do not have exactly one proposal and one contract, with the reason."""
    cycles = Cycles.in_folder(spark, data_dir, rules)
    sales_groups = cycles.with_paperwork(cycles.sales_groups)
    return cycle_quality.find_proposal_issues(
        sales_groups, cycles.sources["crm_proposals"], cycles.sources["crm_contracts"]
    )


def delivery_stage_audit(
    spark: SparkSession, data_dir: str, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Report whether each delivery stage is in the cycle table and, if not, why and how many milestones are lost."""
    cycles = Cycles.in_folder(spark, data_dir, rules)
    cycles.links = materialize(cycles.links)
    return cycle_quality.audit_delivery_stages(
        cycles.links, aggregate_delivery_milestones(cycles.documents), cycles.timeline
    )


def ambiguous_delivery_links(
    spark: SparkSession,
    data_dir: str,
    within_days: int = 90,
    rules: CycleRules = DEFAULT_RULES,
) -> DataFrame:
    """Return delivery stages whose time-based link is ambiguous because the customer had multiple recent leads."""
    cycles = Cycles.in_folder(spark, data_dir, rules)
    return cycle_quality.find_ambiguous_links(
        cycles.delivery_stages, cycles.leads, within_days
    )


def shared_deliveries(
    spark: SparkSession, data_dir: str, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Return deliveries attributed to multiple cycles, which inflate the count of delivered products."""
    return cycle_quality.find_shared_deliveries(
        Cycles.in_folder(spark, data_dir, rules).timeline
    )


def milestone_source_conflicts(
    spark: SparkSession, data_dir: str, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Report per quarter whether schedule, validation and completion are recorded in sales, delivery or both stages."""
    return cycle_quality.summarise_milestone_conflicts(
        Cycles.in_folder(spark, data_dir, rules).timeline
    )
