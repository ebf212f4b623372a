"""Cycle progress reports: states, funnel, backlog, milestone paths and the event log."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_date,
    when,
)

from waymark.functions.times import days_between, month_start
from waymark.plans.cycles.rules import SHARED_MILESTONES
from waymark.plans.cycles.timeline import MILESTONES

EVENTS = {
    "created": "sales_creation_date",
    **MILESTONES,
    "termination": "new_termination_date",
}


def lifecycle_state() -> Column:
    """Return a timeline row's state: ``completed``, ``terminated``, ``not_interested`` or ``open``."""
    return (
        when(col("new_completion_date").isNotNull(), "completed")
        .when(col("new_termination_date").isNotNull(), "terminated")
        .when(~col("new_has_interest"), "not_interested")
        .otherwise("open")
    )


def build_work_list(timeline: DataFrame, report_date: date) -> DataFrame:
    """Return each cycle's state, furthest milestone and last progress time, plus idle days for open cycles."""
    milestone_cases = (
        when(col(column).isNotNull(), name)
        for name, column in reversed(MILESTONES.items())
    )
    idle_days = when(
        col("state") == "open", days_between("last_progress_at", lit(report_date))
    )
    return timeline.select(
        "sales_stage_id",
        lifecycle_state().alias("state"),
        coalesce(*milestone_cases, lit("none")).alias("furthest_milestone"),
        greatest("sales_creation_date", *MILESTONES.values()).alias("last_progress_at"),
    ).withColumn("idle_days", idle_days)


def funnel(timeline: DataFrame) -> DataFrame:
    """Count the cycles in each monthly cohort that reached each milestone, regardless of timing or order."""
    outcomes = ("called", "signed", "scheduled", "delivered", "validated", "completed")
    return (
        timeline.groupBy(month_start("sales_creation_date").alias("cohort_month"))
        .agg(
            count("*").alias("cycles"),
            *(
                count(column).alias(outcome)
                for outcome, column in zip(outcomes, MILESTONES.values())
            ),
            count("new_termination_date").alias("terminated"),
            count_if(~col("new_has_interest")).alias("not_interested"),
        )
        .selectExpr(
            "*",
            "signed / cycles AS signing_rate",
            "completed / cycles AS completion_rate",
        )
    )


def compute_daily_backlog(timeline: DataFrame) -> DataFrame:
    """Count the cycles opened, closed and still open per day, including days with no activity."""
    declined_at = when(~col("new_has_interest"), col("new_creport_date"))
    ended_at = least("new_completion_date", "new_termination_date", declined_at)
    closed_at = when(ended_at.isNotNull(), greatest(ended_at, "sales_creation_date"))
    daily_counts = (
        timeline.select(
            posexplode(array("sales_creation_date", closed_at)).alias("closes", "at")
        )
        .dropna()
        .groupBy(to_date("at").alias("day"))
        .agg(F.sum(1 - col("closes")).alias("opened"), F.sum("closes").alias("closed"))
    )
    # The aggregation leaves at most one row per day, so an unpartitioned window is safe.
    day_window = Window.orderBy("day")
    date_ranges = daily_counts.withColumns(
        {
            "still_open": F.sum(col("opened") - col("closed")).over(day_window),
            "quiet_until": coalesce(date_sub(lead("day").over(day_window), 1), "day"),
        }
    )
    return date_ranges.withColumn(
        "report_date", explode(sequence("day", "quiet_until"))
    ).selectExpr(
        "report_date",
        "if(report_date = day, opened, 0) AS opened",
        "if(report_date = day, closed, 0) AS closed",
        "still_open",
    )


def paths(timeline: DataFrame) -> DataFrame:
    """Return each distinct milestone sequence with its frequency, an in-order flag and the number of skipped steps."""
    path_counts = (
        timeline.select(_sort_events_by_time(MILESTONES).alias("passed"))
        .groupBy(
            col("passed.place").alias("places"),
            array_join("passed.event", ">").alias("names"),
        )
        .agg(count("*").alias("cycles"))
    )
    # Six milestones allow fewer than 2,000 paths, so an unpartitioned window is safe.
    return path_counts.selectExpr(
        "if(names = '', 'none', names) AS path",
        "cycles",
        "cycles / sum(cycles) OVER () AS share",
        "places = sort_array(places) AS in_order",
        "coalesce(array_max(places), 0) - size(places) AS skipped",
    )


def build_event_log(timeline: DataFrame) -> DataFrame:
    """Return one row per cycle and event, numbered chronologically, with the source that recorded the event."""
    event = col("event")
    recorded_in = when(event == "delivery", "deliveries").when(
        event == "termination", "delivery_stage"
    )
    for name in SHARED_MILESTONES:
        recorded_in = recorded_in.when(
            (event == name) & col(f"delivery_{name}").isNotNull(), "delivery_stage"
        )
    return (
        timeline.select(
            "*", posexplode(_sort_events_by_time(EVENTS)).alias("position", "passed")
        )
        .select("*", "passed.event", "passed.event_at")
        .select(
            "sales_stage_id",
            "event",
            "event_at",
            recorded_in.otherwise("sales_stage").alias("recorded_in"),
            (col("position") + 1).alias("event_number"),
        )
    )


def _sort_events_by_time(events: Mapping[str, str]) -> Column:
    """Return the events with a non-null timestamp, sorted by time and then by process order (``place``)."""
    event_structs = (
        struct(
            col(column).alias("event_at"),
            lit(ordinal).alias("place"),
            lit(name).alias("event"),
        )
        for ordinal, (name, column) in enumerate(events.items(), start=1)
    )
    return sort_array(
        F.filter(array(*event_structs), lambda event: event["event_at"].isNotNull())
    )
