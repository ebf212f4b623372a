"""Identify leads (the sales stages that start a cycle) and link delivery stages to them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from waymark.functions.json_values import get_object_field, parse_object
from waymark.functions.times import to_local_time
from waymark.operators.running import max_before, running, sum_before
from waymark.operators.skew import ProfileLike, lookup_join, prune_by_keys
from waymark.operators.temporal import asof_join_backward
from waymark.plans.cycles.rules import REQUEST_DOCUMENT, REQUEST_KEY, CycleRules
from waymark.sources.catalog import Sources

LEAD_SCHEMA = (
    "sales_stage_id bigint, macro_id bigint, sales_creation_date timestamp_ntz, requests bigint, accounts bigint,"
    " first_main_id bigint"
)
LINK_SCHEMA = (
    "delivery_stage_id bigint, macro_id bigint, delivery_creation_date timestamp_ntz, sales_stage_id bigint,"
    " sales_creation_date timestamp_ntz"
)


def find_leads(
    stages: DataFrame,
    accounts: DataFrame,
    docs: DataFrame,
    rules: CycleRules,
    profile: ProfileLike = None,
) -> DataFrame:
    """Return one row per sales stage that has a request for the product and whose customer has an account.

    The ``requests`` and ``accounts`` columns are counts. Aggregating them here avoids fanning out to one row
    per combination in downstream steps.
    """
    request_counts = (
        docs.filter(col("doc_type") == REQUEST_DOCUMENT)
        .select(
            col("stage_id").alias("sales_stage_id"),
            parse_object("data", [REQUEST_KEY]).alias("data"),
        )
        .groupBy("sales_stage_id")
        .agg(
            count_if(
                get_object_field("data", REQUEST_KEY) == rules.product_request
            ).alias("requests")
        )
        .filter("requests > 0")
    )
    customers = accounts.groupBy("macro_id").agg(
        count("*").alias("accounts"), F.min("main_id").alias("first_main_id")
    )
    sales_stages = _filter_stages_by_type(
        stages, rules.sales_stage_type, "sales", rules
    )
    return (
        lookup_join(sales_stages, customers, ["macro_id"], "inner", profile)
        .join(request_counts, "sales_stage_id")
        .select(
            "sales_stage_id",
            "macro_id",
            "sales_creation_date",
            "requests",
            "accounts",
            "first_main_id",
        )
    )


def find_leads_in_batch(
    stages: DataFrame, sources: Sources, rules: CycleRules
) -> DataFrame:
    """Run ``find_leads`` on a batch of stages, pruning the request and account scans by the batch's keys."""
    requests = (
        sources["crm_docs"]
        .filter(col("doc_type") == REQUEST_DOCUMENT)
        .select("stage_id", "doc_type", "data")
    )
    sales_stages = stages.filter(col("type") == rules.sales_stage_type)
    accounts = prune_by_keys(
        sources["crm_main"].select("main_id", "macro_id"), sales_stages, "macro_id"
    )
    return find_leads(
        sales_stages, accounts, prune_by_keys(requests, sales_stages, "stage_id"), rules
    )


def join_lead_accounts(leads: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join each lead to all of its customer's accounts."""
    base_leads = leads.select("macro_id", "sales_stage_id", "sales_creation_date")
    return lookup_join(base_leads, accounts, ["macro_id"], "inner").select(
        "main_id", "project_id", "customer_id", *base_leads.columns
    )


def explode_lead_requests(leads: DataFrame, accounts: DataFrame) -> DataFrame:
    """Explode each lead into one row per combination of request and customer account."""
    return join_lead_accounts(
        leads.withColumn("request", explode(sequence(lit(1), "requests"))), accounts
    )


def find_delivery_stages(stages: DataFrame, rules: CycleRules) -> DataFrame:
    """Return every delivery stage with its customer and local creation time."""
    return _filter_stages_by_type(stages, rules.delivery_stage_type, "delivery", rules)


def link_to_latest_lead(
    delivery_stages: DataFrame, leads: DataFrame, profile: ProfileLike = None
) -> DataFrame:
    """As-of join each delivery stage to the customer's latest lead created strictly before it, if any."""
    candidates = leads.select("macro_id", "sales_creation_date", "sales_stage_id")
    linked = asof_join_backward(
        delivery_stages,
        candidates,
        ["macro_id"],
        "delivery_creation_date",
        "sales_creation_date",
        profile=profile,
    )
    return linked.select(
        *delivery_stages.columns, "sales_stage_id", "sales_creation_date"
    )


def link_one_to_one(delivery_stages: DataFrame, leads: DataFrame) -> DataFrame:
    """Match each delivery stage, in chronological order, to the latest preceding lead that is still unmatched.

    Unmatched leads form a stack, so this reduces to bracket matching and needs no loop: a running sum
    gives the stack height, and a delivery stage matches the last lead pushed at the same height.
    ``differs`` flags the stages whose match is not the latest preceding lead.
    """
    pushes = leads.selectExpr(
        "macro_id",
        "sales_creation_date AS at",
        "1 AS step",
        "sales_stage_id AS stage_id",
    )
    pops = delivery_stages.selectExpr(
        "macro_id", "delivery_creation_date", "-1", "delivery_stage_id"
    )
    is_lead = col("step") == 1
    stack_events = running(
        pushes.union(pops),
        ["macro_id"],
        ["at", "step", "stage_id"],
        height=sum_before(col("step")),
        latest=max_before(when(is_lead, struct("at", "stage_id"))),
    )
    matched = running(
        stack_events.withColumn("height", col("height") + is_lead.cast("int")),
        ["macro_id", "height"],
        ["at", "step", "stage_id"],
        taken=max_before(when(is_lead, struct("at", "stage_id"))),
    )
    return matched.filter(~is_lead).selectExpr(
        "stage_id AS delivery_stage_id",
        "taken.stage_id AS sales_stage_id",
        "NOT taken.stage_id <=> latest.stage_id AS differs",
    )


def _filter_stages_by_type(
    stages: DataFrame, stage_type: str, prefix: str, rules: CycleRules
) -> DataFrame:
    return stages.filter(col("type") == stage_type).select(
        col("stage_id").alias(f"{prefix}_stage_id"),
        "macro_id",
        to_local_time("created_at", rules.time_zone).alias(f"{prefix}_creation_date"),
    )
