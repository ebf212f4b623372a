"""Checks for data quality issues in the CRM sources that would silently distort the cycle table."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    make_dt_interval,
    to_date,
    when,
)

from waymark.functions.json_values import is_object, get_object_field, parse_object
from waymark.functions.times import interval_to_hours
from waymark.operators.selection import filter_without_pushdown
from waymark.plans.cycles.attributes import parse_design_size, parse_owner_id
from waymark.plans.cycles.milestones import get_latest_status_events
from waymark.plans.cycles.rules import (
    STATUSES_BY_EVENT_TYPE,
    DEFAULT_RULES,
    DESIGN_DOCUMENT,
    DESIGN_SIZE_KEY,
    OWNER_KEY,
    CycleRules,
)
from waymark.sources.catalog import Sources
from waymark.sources.tables import SnapshotTable

# (table, foreign key column, referenced table). The column has the same name in both tables.
FOREIGN_KEYS = (
    ("crm_main", "macro_id", "crm_macros"),
    ("crm_stages", "macro_id", "crm_macros"),
    ("crm_status", "macro_id", "crm_macros"),
    ("crm_contracts", "macro_id", "crm_macros"),
    ("crm_docs", "stage_id", "crm_stages"),
    ("crm_status", "doc_id", "crm_docs"),
    ("crm_contracts", "proposal_id", "crm_proposals"),
    ("crm_project_history", "contract_id", "crm_contracts"),
    ("crm_project_history", "project_id", "crm_main"),
    ("crm_deliveries", "main_id", "crm_main"),
)


def build_integrity_report(sources: Sources) -> DataFrame:
    """Count null and orphaned values for each foreign key in ``FOREIGN_KEYS``."""
    return reduce(
        DataFrame.union,
        (_check_foreign_key(sources, *foreign_key) for foreign_key in FOREIGN_KEYS),
    )


def compute_load_freshness(sources: Sources, late_after_hours: int) -> DataFrame:
    """Compute the ingestion lag and ``created_at`` range for each daily load of stages and events."""
    loads = (
        sources[table].select(
            lit(table).alias("source_table"), "created_at", "loaded_at"
        )
        for table in ("crm_stages", "crm_status")
    )
    delay = col("loaded_at") - col("created_at")
    return (
        reduce(DataFrame.union, loads)
        .groupBy("source_table", to_date("loaded_at").alias("load_date"))
        .agg(
            count("*").alias("loaded_rows"),
            count_if(delay > make_dt_interval(hours=lit(late_after_hours))).alias(
                "late_rows"
            ),
            interval_to_hours(F.max(delay)).alias("max_delay_hours"),
            F.min("created_at").alias("oldest_created_at"),
            F.max("created_at").alias("newest_created_at"),
        )
    )


def find_invalid_json(
    docs: DataFrame, macros: DataFrame, rules: CycleRules
) -> DataFrame:
    """Return documents and customers whose JSON, design size or owner is present but cannot be parsed."""
    value = col("value")
    raw_size = when(
        col("doc_type") == DESIGN_DOCUMENT, get_object_field("parsed", DESIGN_SIZE_KEY)
    )
    parsed_docs = docs.withColumn(
        "parsed", parse_object("data", verbatim=[DESIGN_SIZE_KEY])
    ).withColumn("value", raw_size)
    raw_owner = get_object_field("parsed", OWNER_KEY)
    parsed_macros = macros.withColumn(
        "parsed", parse_object("attributes", verbatim=[OWNER_KEY])
    ).withColumn("value", raw_owner)
    return _find_parse_errors(
        parsed_docs,
        "crm_docs",
        "doc_id",
        "data",
        parse_design_size(value, rules),
        "bad_number",
    ).union(
        _find_parse_errors(
            parsed_macros,
            "crm_macros",
            "macro_id",
            "attributes",
            parse_owner_id(value),
            "bad_owner",
        )
    )


def quarantine_unreadable_json(
    sources: Sources, target: str, rules: CycleRules = DEFAULT_RULES
) -> DataFrame:
    """Overwrite the quarantine table at ``target`` with the rows that currently fail to parse."""
    sources.check("crm_docs", "crm_macros")
    invalid_rows = find_invalid_json(sources["crm_docs"], sources["crm_macros"], rules)
    return SnapshotTable(sources.spark, target).replace(invalid_rows)


def find_status_mismatches(docs: DataFrame, status_events: DataFrame) -> DataFrame:
    """Return documents whose status does not match their latest event. A document with no events should be ``draft``."""
    status_matches = when(col("last_event_type").isNull(), col("doc_status") == "draft")
    for event_type, statuses in STATUSES_BY_EVENT_TYPE.items():
        status_matches = status_matches.when(
            col("last_event_type") == event_type, col("doc_status").isin(*statuses)
        )
    doc_statuses = docs.select("doc_id", col("status").alias("doc_status"))
    status_changes = status_events.filter(col("type").isin(*STATUSES_BY_EVENT_TYPE))
    return doc_statuses.join(
        get_latest_status_events(status_changes), "doc_id", "left"
    ).filter(~status_matches.eqNullSafe(True))


def _check_foreign_key(
    sources: Sources, table: str, column: str, referenced_table: str
) -> DataFrame:
    # Unlike a join, union + groupBy lets partial aggregation collapse hot and null keys before the shuffle.
    child_keys = sources[table].selectExpr(
        f"{column} AS id", "1 AS uses", "false AS known"
    )
    parent_keys = sources[referenced_table].selectExpr(column, "0", "true")
    key_counts = (
        child_keys.union(parent_keys)
        .groupBy("id")
        .agg(F.sum("uses").alias("uses"), bool_or("known").alias("known"))
    )
    return key_counts.selectExpr(
        f"'{table}.{column}' AS checked_column",
        "coalesce(sum(uses), 0) AS total_rows",
        "coalesce(sum(uses) FILTER (WHERE id IS NULL), 0) AS null_rows",
        "coalesce(sum(uses) FILTER (WHERE id IS NOT NULL AND NOT known), 0) AS orphan_rows",
        "count(id) FILTER (WHERE NOT known) AS orphan_ids",
    )


def _find_parse_errors(
    df: DataFrame,
    table: str,
    id_col: str,
    json_col: str,
    parsed_value: Column,
    error_code: str,
) -> DataFrame:
    is_unparseable = col("value").isNotNull() & parsed_value.isNull()
    problem = when(~is_object("parsed"), "invalid_json").when(
        is_unparseable, error_code
    )
    checked = df.filter(col(json_col).isNotNull()).select(
        lit(table).alias("source_table"),
        col(id_col).alias("row_id"),
        problem.alias("problem"),
        col(json_col).alias("raw_text"),
    )
    return filter_without_pushdown(checked, col("problem").isNotNull())
