"""As-of and interval joins.

Joining on a key and then filtering on time would produce a Cartesian product for each hot key. These functions
union rows and events into one ordered sequence per key instead, so the cost grows with their combined row count.

In all functions, a null key or timestamp never matches, and a matched event is a struct of its timestamp
followed by its other columns. Those columns, in order, break ties between events with the same timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, when

from waymark.operators.running import max_before, min_after, running, sum_before
from waymark.operators.skew import ProfileLike


def locate_among_events(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_time_col: str,
    *,
    ties_precede: Column | bool = False,
    weight: str | None = None,
    rank_by: Sequence[str] | None = None,
    profile: ProfileLike = None,
) -> DataFrame:
    """Add each row's ``preceding`` and ``following`` event and its ``events_before`` count, matching on ``keys``.

    Events with the same timestamp as the row count as following it, unless ``ties_precede`` is true. ``weight``
    names a column holding the number of events each event row represents. ``rank_by`` overrides the struct's
    fields, so that ``preceding`` is the greatest earlier event in that sort order rather than the most recent.
    """
    event_cols = rank_by or [
        event_time_col,
        *(name for name in events.columns if name not in (*keys, event_time_col)),
    ]
    tagged_rows = df.withColumns(
        {"_at": col(time_col), "_side": when(lit(ties_precede), 1).otherwise(-1)}
    )
    tagged_events = events.dropna(subset=[*keys, event_time_col]).select(
        *keys,
        col(event_time_col).alias("_at"),
        lit(0).alias("_side"),
        struct(*event_cols).alias("_event"),
        (col(weight) if weight else lit(1)).alias("_weight"),
    )
    sequence = running(
        tagged_rows.unionByName(tagged_events, allowMissingColumns=True),
        keys,
        ["_at", "_side"],
        profile,
        preceding=max_before(col("_event")),
        following=min_after(col("_event")),
        events_before=sum_before(col("_weight")),
    )
    following = when(col("_at").isNotNull(), col("following")).alias("following")
    return sequence.filter("_side != 0").select(
        *df.columns, "preceding", following, "events_before"
    )


def asof_join_backward(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_time_col: str,
    *,
    strict: bool = True,
    profile: ProfileLike = None,
) -> DataFrame:
    """Join each row to the latest event before it. Ties resolve to the greatest event struct."""
    joined = locate_among_events(
        df,
        events,
        keys,
        time_col,
        event_time_col,
        ties_precede=not strict,
        profile=profile,
    )
    return joined.select(*df.columns, "preceding.*")


def asof_join_forward(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_time_col: str,
    *,
    strict: bool = True,
    profile: ProfileLike = None,
) -> DataFrame:
    """Join each row to the earliest event after it. Ties resolve to the smallest event struct."""
    joined = locate_among_events(
        df, events, keys, time_col, event_time_col, ties_precede=strict, profile=profile
    )
    return joined.select(*df.columns, "following.*")


def aggregate_interval_events(
    intervals: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    event_time_col: str,
    *,
    include_start: bool = False,
    profile: ProfileLike = None,
) -> DataFrame:
    """Add the event count (``events``) and the ``first`` and ``last`` event to each distinct interval.

    Both bounds are exclusive, unless ``include_start`` makes the start inclusive. A null end is unbounded.
    """
    bounds = intervals.withColumn("_is_end", explode(array(lit(False), lit(True))))
    is_end = col("_is_end")
    max_timestamp = lit("+294246-12-31").cast("timestamp_ntz")
    bounds = bounds.withColumn(
        "_bound",
        when(is_end, coalesce(end_col, max_timestamp)).otherwise(col(start_col)),
    )
    joined = locate_among_events(
        bounds,
        events,
        keys,
        "_bound",
        event_time_col,
        ties_precede=~(is_end | include_start),
        profile=profile,
    )
    aggregated = joined.groupBy(*intervals.columns).agg(
        F.sum(when(is_end, 1).otherwise(-1) * col("events_before")).alias("events"),
        F.max(when(~is_end, col("following"))).alias("first"),
        F.max(when(is_end, col("preceding"))).alias("last"),
    )
    has_events = col(start_col).isNotNull() & (col("events") > 0)
    return aggregated.select(
        *intervals.columns,
        when(has_events, col("events")).otherwise(0).alias("events"),
        *(when(has_events, col(name)).alias(name) for name in ("first", "last")),
    )
