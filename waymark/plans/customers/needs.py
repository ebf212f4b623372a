"""Customers' incremental product needs and the accuracy of proposed sizes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    year,
)

from waymark.functions.times import month_start
from waymark.operators.summaries import exact_median

# Maps each aggregation grain of the needs report to its dimension columns.
GRAINS = {
    "segment_channel": ("segment", "channel"),
    "segment": ("segment",),
    "channel": ("channel",),
    "total": (),
}


def aggregate_incremental_needs(cycles: DataFrame) -> DataFrame:
    """Aggregate incremental needs per year at each of ``GRAINS``. ``cycles`` is read twice, so materialize it first."""
    grain_structs = (
        struct(
            lit(grain).alias("grain"),
            *(
                (col(name) if name in dimensions else lit("all")).alias(name)
                for name in ("segment", "channel")
            ),
        )
        for grain, dimensions in GRAINS.items()
    )
    exploded = cycles.dropna(subset="incremental_needs").select(
        year("sales_creation_date").alias("cohort_year"),
        inline(array(*grain_structs)),
        "macro_id",
        "incremental_needs",
    )
    group_cols = ["cohort_year", "grain", "segment", "channel"]
    totals = exploded.groupBy(*group_cols).agg(
        count("*").alias("cycles"),
        count_distinct("macro_id").alias("customers"),
        F.sum("incremental_needs").cast("decimal(38,2)").alias("total_needs"),
    )
    totals = totals.withColumn(
        "mean_needs", col("total_needs").cast("double") / col("cycles")
    )
    return totals.join(
        exact_median(exploded, group_cols, "incremental_needs", "median_needs"),
        group_cols,
    )


def compute_design_size_gaps(cycles: DataFrame) -> DataFrame:
    """Summarise design size minus proposed size per signing month, for cycles that have both."""
    gap = col("gap")
    proposed_size = col("new_proposal_attributes")
    return (
        cycles.withColumn("gap", col("new_design_attributes") - proposed_size)
        .filter("gap IS NOT NULL AND new_signing_date IS NOT NULL")
        .groupBy(month_start("new_signing_date").alias("signing_month"))
        .agg(
            count("*").alias("cycles"),
            count_if(gap > 0).alias("design_larger"),
            count_if(gap == 0).alias("design_equal"),
            count_if(gap < 0).alias("design_smaller"),
            F.sum(gap).cast("decimal(38,2)").alias("total_gap"),
            avg(F.abs(try_divide(gap.cast("double"), proposed_size))).alias(
                "mean_relative_gap"
            ),
        )
    )
