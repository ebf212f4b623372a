"""Build one timeline per cycle from its sales stage, delivery stages and crew visits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, expr, lit, when

from waymark.operators.selection import first_per_key
from waymark.operators.skew import ProfileLike, lookup_join
from waymark.operators.temporal import asof_join_forward, aggregate_interval_events
from waymark.plans.cycles.rules import (
    MILESTONE_DOCUMENTS,
    SHARED_MILESTONES,
    CycleRules,
)

# The six milestones, in process order, mapped to their timestamp columns in the timeline.
MILESTONES = {
    "call_report": "new_creport_date",
    "signing": "new_signing_date",
    "schedule": "new_schedule_date",
    "delivery": "delivery_start",
    "validation": "new_validation_date",
    "completion": "new_completion_date",
}
TIMELINE_COLUMNS = (
    "sales_stage_id",
    "macro_id",
    "main_id",
    "delivery_stage_id",
    "new_has_interest",
    "sales_creation_date",
    "delivery_creation_date",
    *MILESTONES.values(),
    "new_termination_date",
)


def get_product_visits(deliveries: DataFrame, rules: CycleRules) -> DataFrame:
    """Return the distinct crew visits that deliver a product, as ``main_id`` and local ``start_time``."""
    delivers_product = col("services").contains(rules.delivery_service_marker)
    return (
        deliveries.filter(delivers_product)
        .select("main_id", "start_time")
        .dropna()
        .distinct()
    )


def join_sales_with_first_visit(
    leads: DataFrame,
    sales_milestones: DataFrame,
    customer_visits: DataFrame,
    profile: ProfileLike = None,
) -> DataFrame:
    """Join each lead to its sales groups, if any, and to the customer's first visit after each group's signing.

    No later visit can be the cycle's delivery, so there is no need to check each customer account separately.
    """
    sales = leads.join(sales_milestones, "sales_stage_id", "left").withColumnsRenamed(
        _stage_milestone_columns("sales")
    )
    return asof_join_forward(
        sales,
        customer_visits,
        ["macro_id"],
        "new_signing_date",
        "start_time",
        profile=profile,
    )


def build_timeline(
    leads: DataFrame,
    sales: DataFrame,
    delivery_milestones: DataFrame,
    profile: ProfileLike = None,
) -> DataFrame:
    """Return one row per lead with ``TIMELINE_COLUMNS`` and the lead's request and account counts.

    Each cycle uses its earliest delivery stage, whose timestamps take precedence over the sales stage's; both
    originals are kept as ``sales_<milestone>`` and ``delivery_<milestone>``. The delivery is the first visit
    between signing and validation. Ties are broken by earliest delivery, then in favor of "not interested".
    """
    stages = delivery_milestones.drop("sales_creation_date").withColumnsRenamed(
        _stage_milestone_columns("delivery")
    )
    # Add a lowest-priority fallback row with no stage for every lead. This makes the stages the join side
    # that can be split to handle skew, however many one lead has.
    stage_candidates = stages.unionByName(
        leads.select("sales_stage_id"), allowMissingColumns=True
    )
    candidates = lookup_join(
        stage_candidates, sales, ["sales_stage_id"], "inner", profile
    ).withColumns(
        {
            MILESTONE_DOCUMENTS[name]: coalesce(f"delivery_{name}", f"sales_{name}")
            for name in SHARED_MILESTONES
        }
    )
    is_delivered = expr(
        "coalesce(start_time < new_validation_date, start_time IS NOT NULL)"
    )
    candidates = candidates.withColumns(
        {
            "delivery_start": when(is_delivered, col("start_time")),
            "main_id": when(is_delivered, col("main_id")).otherwise(
                col("first_main_id")
            ),
            "new_has_interest": coalesce("new_has_interest", lit(True)),
        }
    )
    earliest_first = map(asc_nulls_last, ("delivery_creation_date", "delivery_start"))
    order_by = [*earliest_first, "new_has_interest", "delivery_stage_id"]
    return first_per_key(
        candidates.drop("start_time", "first_main_id"), ["sales_stage_id"], order_by
    )


def count_visits(
    timeline: DataFrame, visits: DataFrame, profile: ProfileLike = None
) -> DataFrame:
    """Count visits to each cycle's account between signing and validation, with the first and last visit times."""
    interval_cols = ("new_signing_date", "new_validation_date")
    cycles = timeline.select("sales_stage_id", "main_id", *interval_cols)
    visit_stats = aggregate_interval_events(
        cycles, visits, ["main_id"], *interval_cols, "start_time", profile=profile
    )
    return visit_stats.selectExpr(
        "sales_stage_id",
        "events AS visits",
        "first.start_time AS first_visit",
        "last.start_time AS last_visit",
    )


def _stage_milestone_columns(stage: str) -> dict[str, str]:
    return {MILESTONE_DOCUMENTS[name]: f"{stage}_{name}" for name in SHARED_MILESTONES}
