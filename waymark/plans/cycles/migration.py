"""Migrate the documents of each cycle's sales and delivery stages into one unified stage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, lit, when

from waymark.operators.selection import first_per_key
from waymark.operators.skew import lookup_join
from waymark.plans.cycles.model import LEAD_TABLES, Cycles
from waymark.plans.cycles.rules import (
    DEFAULT_RULES,
    MILESTONE_DOCUMENTS,
    SHARED_MILESTONES,
    CycleRules,
)
from waymark.sources.catalog import Sources
from waymark.sources.scratch import materialize, scratch_scope
from waymark.sources.tables import publish_tables


class MigrationError(ValueError):
    """Raised when a document would be missing or duplicated in the migration output."""


def migrate_to_unified_stages(
    sources: Sources, target: str, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Publish the old-to-unified stage mapping, the migrated ``documents``, and the ``unlinked`` ones for review.

    A unified stage reuses its lead's id. Nothing is published under ``target`` unless every document of a lead
    or delivery stage is in exactly one of the two document tables. Returns the union of those tables.
    """
    sources.check(*LEAD_TABLES, "crm_status")
    spark = sources.spark
    docs = sources["crm_docs"]
    cycles = Cycles(sources, rules)
    with scratch_scope(spark):
        stages = materialize(build_unified_stages(cycles.leads, cycles.links))
        source_docs = docs.select(
            "doc_id", col("stage_id").alias("old_stage_id"), "doc_type"
        )
        stage_docs = lookup_join(
            source_docs,
            stages,
            ["old_stage_id"],
            "inner",
            cycles.hot("stage_id", "crm_docs"),
        )
        stage_docs = materialize(
            stage_docs.join(
                cycles.approvals.toDF("doc_id", "approved_at"), "doc_id", "left"
            )
        )
        documents = materialize(with_dispositions(stage_docs))
        _validate_migrated_once(stage_docs, documents)

        is_linked = col("sales_stage_id").isNotNull()
        migrated, unlinked = documents.filter(is_linked), documents.filter(~is_linked)
        migrated, unlinked, _ = publish_tables(
            target,
            documents=migrated,
            unlinked=unlinked,
            stages=stages.filter(is_linked),
        )
        return migrated.union(unlinked)


def build_unified_stages(leads: DataFrame, links: DataFrame) -> DataFrame:
    """Map each lead and delivery stage to its ``sales_stage_id``. ``delivery_creation_date`` is null for leads."""
    delivery_stages = links.selectExpr(
        "delivery_stage_id AS old_stage_id", "sales_stage_id", "delivery_creation_date"
    )
    return delivery_stages.union(
        leads.selectExpr("sales_stage_id AS old_stage_id", "sales_stage_id", "NULL")
    )


def with_dispositions(documents: DataFrame) -> DataFrame:
    """Assign each document a ``disposition``, selecting one ``record`` per unified stage and milestone.

    The record is the first approved document of the earliest delivery stage that has one, falling back to the sales
    stage. The other approved documents are its duplicates, and non-milestone documents are attachments.
    """
    doc_type = col("doc_type")
    is_sales_stage = col("delivery_creation_date").isNull()
    is_milestone = doc_type.isin(*SHARED_MILESTONES) | (
        is_sales_stage & doc_type.isin(*MILESTONE_DOCUMENTS)
    )
    exclusion_reason = (
        when(col("sales_stage_id").isNull(), "unlinked")
        .when(~is_milestone.eqNullSafe(True), "attachment")
        .when(col("approved_at").isNull(), "unapproved")
    )
    keys = ["sales_stage_id", "doc_type"]
    candidates = documents.filter(exclusion_reason.isNull())
    records = first_per_key(
        candidates,
        keys,
        [asc_nulls_last("delivery_creation_date"), "approved_at", "doc_id"],
    )
    matched = lookup_join(
        candidates,
        records.select(*keys, col("doc_id").alias("record_doc_id")),
        keys,
        "inner",
    )
    output_columns = ("doc_id", "old_stage_id", *keys, "approved_at")
    disposition = expr(
        "if(doc_id = record_doc_id, 'record', 'duplicate') AS disposition"
    )
    excluded = documents.filter(exclusion_reason.isNotNull()).select(
        *output_columns, exclusion_reason, lit(None)
    )
    return matched.select(*output_columns, disposition, "record_doc_id").union(excluded)


def _validate_migrated_once(expected: DataFrame, actual: DataFrame) -> None:
    row_counts = expected.select("doc_id", lit(0).alias("rows")).union(
        actual.select("doc_id", lit(1))
    )
    if (
        violations := row_counts.groupBy("doc_id")
        .agg(F.sum("rows").alias("rows"))
        .filter("rows != 1")
        .take(5)
    ):
        raise MigrationError(
            f"Documents that would be lost or doubled include {[row.doc_id for row in violations]}"
        )
