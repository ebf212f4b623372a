"""Cycle enrichment: customer attributes and the product size before and after each cycle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc_nulls_last, lit, trim

from waymark.functions.json_values import get_object_field, parse_object
from waymark.functions.numbers import to_bigint, to_scaled_decimal
from waymark.functions.times import to_local_time
from waymark.operators.selection import first_per_key
from waymark.operators.skew import ProfileLike, lookup_join
from waymark.operators.temporal import locate_among_events
from waymark.plans.cycles.rules import (
    CUSTOMER_TYPE_KEYS,
    DESIGN_DOCUMENT,
    DESIGN_SIZE_KEY,
    OWNER_KEY,
    CycleRules,
)

_CUSTOMER_ATTRIBUTE_KEYS = {"sales_owner_id": OWNER_KEY} | {
    key: key for key in CUSTOMER_TYPE_KEYS
}
# History entries are ranked by latest UTC timestamp, with ties broken by highest contract id, then largest size.
_HISTORY_ORDER_COLUMNS = ("created_at", "contract_id", "attributes")


def with_customer_attributes(
    df: DataFrame, macros: DataFrame, *attribute_names: str, profile: ProfileLike = None
) -> DataFrame:
    """Add any of ``sales_owner_id``, ``segment``, ``channel`` and ``territory``, joining on ``macro_id``.

    A missing or unparseable owner is null; the other three attributes default to ``unknown``.
    """
    json_keys = {name: _CUSTOMER_ATTRIBUTE_KEYS[name] for name in attribute_names}
    customers = macros.withColumn(
        "attributes", parse_object("attributes", verbatim=list(json_keys.values()))
    ).select(
        "macro_id",
        *(
            get_object_field("attributes", key).alias(name)
            for name, key in json_keys.items()
        )
    )
    cleaned_columns = {
        name: (
            coalesce(name, lit("unknown"))
            if name in CUSTOMER_TYPE_KEYS
            else parse_owner_id(col(name))
        )
        for name in attribute_names
    }
    return lookup_join(df, customers, ["macro_id"], profile=profile).withColumns(
        cleaned_columns
    )


def parse_owner_id(text: Column) -> Column:
    """Parse a sales owner id, returning null if it is invalid."""
    return to_bigint(trim(text))


def parse_design_size(text: Column, rules: CycleRules) -> Column:
    """Parse a design size into the unit used by the project history, returning null if it is invalid."""
    return to_scaled_decimal(text, rules.design_unit_power_of_ten)


def extract_design_sizes(docs: DataFrame, rules: CycleRules) -> DataFrame:
    """Extract the size from each design document, regardless of approval status."""
    return (
        docs.filter(col("doc_type") == DESIGN_DOCUMENT)
        .withColumn("data", parse_object("data", verbatim=[DESIGN_SIZE_KEY]))
        .withColumn("size", get_object_field("data", DESIGN_SIZE_KEY))
        .select(
            "doc_id",
            col("stage_id").alias("sales_stage_id"),
            parse_design_size(col("size"), rules).alias("new_design_attributes"),
        )
    )


def get_previous_contract_per_project(
    history: DataFrame,
    leads: DataFrame,
    accounts: DataFrame,
    rules: CycleRules,
    hot_customers: ProfileLike = None,
    hot_projects: ProfileLike = None,
) -> DataFrame:
    """Return each project's contract and size from the last history entry before its latest lead."""
    latest_lead_date = F.max("sales_creation_date").alias("sales_creation_date")
    latest_per_customer = leads.groupBy("macro_id").agg(latest_lead_date)
    account_projects = accounts.select("main_id", "macro_id", "project_id")
    projects = lookup_join(
        account_projects, latest_per_customer, ["macro_id"], "inner", hot_customers
    )
    latest_per_project = projects.groupBy("project_id").agg(latest_lead_date)

    entries = lookup_join(
        history.select("project_id", *_HISTORY_ORDER_COLUMNS),
        latest_per_project,
        ["project_id"],
        "inner",
        hot_projects,
    )
    prior_entries = entries.filter(
        to_local_time("created_at", rules.time_zone) < col("sales_creation_date")
    )
    return first_per_key(
        prior_entries,
        ["project_id"],
        [desc_nulls_last(name) for name in _HISTORY_ORDER_COLUMNS],
    ).selectExpr(
        "project_id",
        "contract_id AS previous_contract_id",
        "attributes AS original_attributes",
    )


def get_previous_contract_per_cycle(
    history: DataFrame,
    lead_accounts: DataFrame,
    project_contracts: DataFrame,
    rules: CycleRules,
) -> DataFrame:
    """Return the contract and size as of lead creation. ``differs`` flags mismatches with ``project_contracts``."""
    cycles = lead_accounts.select(
        "sales_stage_id", "main_id", "project_id", "sales_creation_date"
    )
    entries = history.withColumn(
        "local_at", to_local_time("created_at", rules.time_zone)
    )
    cycles_with_history = locate_among_events(
        lookup_join(cycles, project_contracts, ["project_id"]),
        entries,
        ["project_id"],
        "sales_creation_date",
        "local_at",
        rank_by=_HISTORY_ORDER_COLUMNS,
        profile=cycles.select("project_id").union(history.select("project_id")),
    )
    return cycles_with_history.selectExpr(
        "sales_stage_id",
        "main_id",
        "project_id",
        "preceding.created_at AS entry_at",
        "preceding.contract_id AS previous_contract_id",
        "preceding.attributes AS original_attributes",
        "NOT preceding.contract_id <=> previous_contract_id"
        " OR NOT preceding.attributes <=> original_attributes AS differs",
    )
