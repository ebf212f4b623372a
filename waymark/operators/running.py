"""Skew-aware running aggregates that distribute each hot key across multiple tasks."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from waymark.operators.skew import (
    ProfileLike,
    resolve_profile,
    compute_salt,
    get_shuffle_partitions,
)
from waymark.sources.scratch import materialize


class RunningAggregate(NamedTuple):
    """An aggregate over the rows preceding or following the current row. ``merge`` combines two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    looks_ahead: bool


def sum_before(value: Column) -> RunningAggregate:
    """Sum ``value`` over preceding rows, defaulting to zero if there are none."""
    return RunningAggregate(value, F.sum, _add, looks_ahead=False)


def sum_after(value: Column) -> RunningAggregate:
    """Sum ``value`` over following rows, defaulting to zero if there are none."""
    return RunningAggregate(value, F.sum, _add, looks_ahead=True)


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum over preceding rows. Acts like ``lag`` for a struct that starts with the sort columns."""
    return RunningAggregate(value, F.max, greatest, looks_ahead=False)


def min_after(value: Column) -> RunningAggregate:
    """Take the minimum over following rows. Acts like ``lead`` for a struct that starts with the sort columns."""
    return RunningAggregate(value, F.min, least, looks_ahead=True)


def running(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    profile: ProfileLike = None,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add one running aggregate column per measure, partitioned by ``keys`` and sorted by ``order_by`` ascending.

    Hot keys go through the more expensive ``running_by_range``; all other keys use a regular window.
    Hot keys are detected from ``profile`` if given, as in ``lookup_join``.
    """
    window_cols = _build_window_columns(keys, order_by, measures)
    result_cols = {
        name: measure.merge(window_cols[name], lit(None))
        for name, measure in measures.items()
    }
    hot_keys = resolve_profile(df, keys, profile)
    if not hot_keys.parts:
        return df.withColumns(result_cols)
    is_hot = hot_keys.is_hot(keys)
    return (
        df.filter(~is_hot)
        .withColumns(result_cols)
        .unionByName(running_by_range(df.filter(is_hot), keys, order_by, **measures))
    )


def running_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Compute ``running`` aggregates for a bounded number of hot keys, or globally if ``keys`` is empty.

    Rows are split into evenly sized range partitions. Each partition gets its own window, and the results
    are merged with the key's partial aggregates from the other partitions.
    """
    # Salt the sort key so that ties can span partitions. Materialize the result, because range boundaries
    # are sampled and both consumers below must see the same partitioning.
    ranges = df.repartitionByRange(*keys, *order_by, compute_salt(df))
    partitioned_df = materialize(ranges.withColumn("_slice", spark_partition_id()))
    # Join on a struct because, unlike its individual columns, it compares null fields as equal.
    join_key = struct("_slice", *keys).alias("_part")

    partials = partitioned_df.groupBy(*keys, "_slice")
    partials = partials.agg(
        *(
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        )
    )
    carry_cols = _build_window_columns(
        keys,
        ["_slice"],
        {name: measures[name]._replace(value=col(name)) for name in measures},
    )
    # A key's partitions are contiguous, so there are at most (keys + partitions) rows to broadcast.
    carry_df = partials.select(
        join_key, *(carry_cols[name].alias(f"_carried_{name}") for name in measures)
    )

    repartitioned_df = partitioned_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_slice"
    )
    windowed_df = repartitioned_df.withColumns(
        _build_window_columns(["_slice", *keys], order_by, measures)
    ).select("*", join_key)
    merged_cols = (
        measure.merge(col(name), col(f"_carried_{name}")).alias(name)
        for name, measure in measures.items()
    )
    return windowed_df.join(broadcast(carry_df), "_part", "left").select(
        *df.columns, *merged_cols
    )


def _build_window_columns(
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, RunningAggregate],
) -> dict[str, Column]:
    # Reverse the sort for look-ahead aggregates, since Spark recomputes an unbounded following frame for every row.
    preceding = Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    windows = {
        False: preceding.orderBy(*order_by),
        True: preceding.orderBy(*map(desc, order_by)),
    }
    return {
        name: measure.aggregate(measure.value).over(windows[measure.looks_ahead])
        for name, measure in measures.items()
    }


def _add(left: Column, right: Column) -> Column:
    return coalesce(left, lit(0)) + coalesce(right, lit(0))
