"""Cycle time metrics: step durations, SLA compliance and time to completion."""

from collections.abc import Mapping
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    expr,
    inline,
    lit,
    percentile,
    product,
    struct,
    to_date,
    when,
)

from waymark.functions.times import days_between, month_start, quarter_start
from waymark.plans.cycles.timeline import MILESTONES
from waymark.plans.process.progress import lifecycle_state

# Each milestone ends a step that starts at the previous milestone: name -> (start column, end column).
STEPS = dict(zip(MILESTONES, pairwise(["sales_creation_date", *MILESTONES.values()])))
DEFAULT_TARGET_DAYS = {
    "call_report": 5,
    "signing": 21,
    "schedule": 14,
    "delivery": 21,
    "validation": 10,
    "completion": 10,
}


def compute_step_durations(timeline: DataFrame) -> DataFrame:
    """Summarise step and total cycle durations in calendar days, by the quarter in which the cycle began."""
    steps = STEPS | {"total": ("sales_creation_date", "new_completion_date")}
    # Exact percentiles keep one counter per distinct day count, regardless of the number of cycles.
    percentiles = percentile("days", [0.5, 0.9])
    return (
        timeline.select(
            quarter_start("sales_creation_date").alias("cohort_quarter"),
            _explode_steps(steps),
        )
        .withColumn("days", days_between("started", "ended"))
        .dropna(subset="days")
        .groupBy("cohort_quarter", "step")
        .agg(
            count("*").alias("cycles"),
            count_if(col("days") < 0).alias("negative_cycles"),
            avg("days").alias("mean_days"),
            percentiles[0].alias("median_days"),
            percentiles[1].alias("p90_days"),
        )
    )


def compute_sla_compliance(
    timeline: DataFrame, target_days: Mapping[str, int], report_date: date
) -> DataFrame:
    """Count met, late, overdue and pending milestones by due month, excluding unreached ones in closed cycles."""
    sla_days = coalesce(
        *(when(col("step") == name, limit) for name, limit in target_days.items())
    )
    end_date = to_date("ended")
    due_date = col("due")
    steps = (
        timeline.select(lifecycle_state().alias("state"), _explode_steps(STEPS))
        .withColumn("due", date_add(to_date("started"), sla_days))
        .filter("due IS NOT NULL AND (ended IS NOT NULL OR state = 'open')")
    )
    return (
        steps.groupBy(
            month_start("due").alias("due_month"), col("step").alias("milestone")
        )
        .agg(
            count_if(end_date <= due_date).alias("met"),
            count_if(end_date > due_date).alias("late"),
            count_if(end_date.isNull() & (due_date < report_date)).alias("overdue"),
            count_if(end_date.isNull() & (due_date >= report_date)).alias("pending"),
        )
        .withColumn("met_rate", expr("try_divide(met, met + late + overdue)"))
    )


def compute_completion_survival(
    cycles: DataFrame, group_col: str, report_date: date
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of cycles still unfinished, by days since signing.

    Terminated and open cycles are right-censored: they count as at risk for as long as they were observed.
    The windows run over one aggregated row per day count, not over individual cycles.
    """
    observed_until = coalesce(
        to_date("new_completion_date"),
        to_date("new_termination_date"),
        lit(report_date),
    )
    durations = (
        cycles.withColumn(
            "elapsed_days", days_between("new_signing_date", observed_until)
        )
        .filter("elapsed_days >= 0")
        .groupBy(group_col, "elapsed_days")
        .agg(count("*").alias("ended"), count("new_completion_date").alias("completed"))
    )
    group_window = Window.partitionBy(group_col)
    at_risk = F.sum("ended").over(group_window.orderBy(desc("elapsed_days")))
    survival_prob = product(1 - col("completed") / col("at_risk")).over(
        group_window.orderBy("elapsed_days")
    )
    return (
        durations.select(
            group_col, "elapsed_days", at_risk.alias("at_risk"), "completed"
        )
        .filter("completed > 0")
        .withColumn("unfinished_share", survival_prob)
    )


def _explode_steps(steps: Mapping[str, tuple[str, str]]) -> Column:
    step_structs = (
        struct(
            lit(name).alias("step"),
            col(start).alias("started"),
            col(end).alias("ended"),
        )
        for name, (start, end) in steps.items()
    )
    return inline(array(*step_structs))
