"""Sales owner performance, product adoption and repeat purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    median,
    posexplode,
    struct,
    when,
    year,
)

from waymark.functions.times import days_between
from waymark.operators.running import max_before, running, sum_before
from waymark.operators.skew import ProfileLike, lookup_join
from waymark.operators.summaries import rank_descending
from waymark.plans.cycles.attributes import with_customer_attributes
from waymark.sources.scratch import materialize


def build_owner_scorecard(cycles: DataFrame) -> DataFrame:
    """Aggregate metrics per sales owner and year, ranking owners by the number of signed cycles."""
    is_signed = col("new_signing_date").isNotNull()
    owner_metrics = (
        cycles.filter("sales_owner_id IS NOT NULL")
        .groupBy("sales_owner_id", year("sales_creation_date").alias("cohort_year"))
        .agg(
            count("*").alias("cycles"),
            count_if(is_signed).alias("signed"),
            count("new_completion_date").alias("completed"),
            count("new_termination_date").alias("terminated"),
            count_if("new_contract_active").alias("active_contracts"),
            F.sum(when(is_signed, col("incremental_needs")))
            .cast("decimal(38,2)")
            .alias("signed_needs"),
            median(days_between("sales_creation_date", "new_signing_date")).alias(
                "median_days_to_sign"
            ),
        )
    )
    return rank_descending(
        materialize(owner_metrics), ["cohort_year"], "signed", "signed_rank"
    )


def compute_product_adoption(
    timeline: DataFrame, accounts: DataFrame, history: DataFrame, macros: DataFrame
) -> DataFrame:
    """Count customers with a lead, a purchase and a repeat purchase, by segment and year of first contract."""
    project_starts = history.groupBy("project_id").agg(
        F.min("created_at").alias("started_at")
    )
    customer_accounts = accounts.filter("macro_id IS NOT NULL").select(
        "main_id", "macro_id", "project_id"
    )
    customers = (
        lookup_join(customer_accounts, project_starts, ["project_id"])
        .groupBy("macro_id")
        .agg(coalesce(year(F.min("started_at")), lit(0)).alias("first_year"))
    )
    purchases = timeline.groupBy("macro_id").agg(
        count("new_signing_date").alias("purchases")
    )
    return (
        with_customer_attributes(customers, macros, "segment", profile=macros)
        .join(purchases, "macro_id", "left")
        .groupBy("segment", "first_year")
        .agg(
            count("*").alias("customers"),
            count("purchases").alias("with_lead"),
            count_if(col("purchases") >= 1).alias("buyers"),
            count_if(col("purchases") >= 2).alias("repeat_buyers"),
        )
        .withColumn("adoption_rate", col("buyers") / col("customers"))
    )


def build_cycle_sequence(timeline: DataFrame, profile: ProfileLike = None) -> DataFrame:
    """Number each customer's cycles, adding the previous cycle and the count of signings before each cycle began."""
    # On equal timestamps, creation events sort before signings, so a tied signing is not counted as earlier.
    event_cols = posexplode(array("sales_creation_date", "new_signing_date")).alias(
        "is_signing", "at"
    )
    is_signing = col("is_signing")
    sequence = running(
        timeline.select("sales_stage_id", "macro_id", event_cols).dropna(subset="at"),
        ["macro_id"],
        ["at", "is_signing", "sales_stage_id"],
        profile,
        cycles_before=sum_before(1 - is_signing),
        signed_before=sum_before(is_signing),
        previous=max_before(when(is_signing == 0, struct("at", "sales_stage_id"))),
    )
    return sequence.filter(is_signing == 0).select(
        "sales_stage_id",
        "macro_id",
        (col("cycles_before") + 1).alias("cycle_number"),
        col("previous.sales_stage_id").alias("previous_stage_id"),
        days_between("previous.at", "at").alias("days_since_previous"),
        "signed_before",
    )
