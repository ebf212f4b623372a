"""Streaming jobs that incrementally update stage links and project state from stages and project history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from waymark.operators.skew import lookup_join
from waymark.plans.cycles.leads import (
    LEAD_SCHEMA,
    LINK_SCHEMA,
    find_delivery_stages,
    find_leads_in_batch,
    link_to_latest_lead,
)
from waymark.plans.cycles.rules import DEFAULT_RULES, CycleRules
from waymark.sources.catalog import Sources
from waymark.sources.scratch import materialize
from waymark.sources.tables import AppendLog, KeyedTable
from waymark.streaming.runs import process_available_batches, upsert_streaming_aggregate


def track_delivery_links(
    sources: Sources, target: str, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Link each delivery stage to the latest preceding lead, updating the link when a lead arrives late."""
    sources.check("crm_main", "crm_docs")
    leads = AppendLog(sources.spark, f"{target}/leads", LEAD_SCHEMA, sort_by="macro_id")
    links = KeyedTable(
        sources.spark,
        f"{target}/links",
        LINK_SCHEMA,
        ["delivery_stage_id"],
        sort_by="macro_id",
    )

    def link_batch(stages: DataFrame, batch_id: int) -> None:
        stages = materialize(stages)
        new_leads = leads.append(find_leads_in_batch(stages, sources, rules), batch_id)
        new_stages = find_delivery_stages(stages, rules)
        affected_stages = _find_affected_links(
            links.seek(new_leads, batch_id - 1), new_leads
        ).select(new_stages.columns)
        stages_to_link = materialize(new_stages.union(affected_stages))
        links.upsert(
            link_to_latest_lead(stages_to_link, leads.seek(stages_to_link, batch_id)),
            batch_id,
        )

    process_available_batches(
        sources.stream("crm_stages").drop("loaded_at"), target, link_batch
    )
    return links.read()


def track_project_state(sources: Sources, target: str) -> DataFrame:
    """Upsert each project's latest history entry. A late-arriving entry never overwrites a newer one."""
    latest = F.max(
        struct("created_at", "contract_id", "attributes", "billing_status")
    ).alias("latest")
    state = sources.stream("crm_project_history").groupBy("project_id").agg(latest)
    state_exprs = (
        "latest.contract_id",
        "latest.attributes",
        "latest.billing_status",
        "latest.created_at AS updated_at",
    )
    return upsert_streaming_aggregate(
        state.selectExpr("project_id", *state_exprs), target, "project_id"
    )


def _find_affected_links(links: DataFrame, new_leads: DataFrame) -> DataFrame:
    """Return the existing links that may need to be reassigned to one of the new leads."""
    lead_date_ranges = new_leads.groupBy("macro_id").agg(
        F.min("sales_creation_date").alias("oldest"),
        F.max("sales_creation_date").alias("newest"),
    )
    return lookup_join(links, lead_date_ranges, ["macro_id"], "inner").filter(
        "oldest < delivery_creation_date AND (sales_creation_date IS NULL OR sales_creation_date <= newest)"
    )
