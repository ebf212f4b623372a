"""Tests for the generic operators against brute-force results, using data with a hot key, ties and nulls."""

from collections import Counter
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, spark_partition_id, when

from tests.builders import day, make_df, settings
from tests.comparison import assert_same_rows, collect_sorted_rows
from waymark.operators.graphs import group_by_shared_values, find_tree_roots
from waymark.operators.running import (
    max_before,
    min_after,
    running,
    sum_after,
    sum_before,
    running_by_range,
)
from waymark.operators.selection import first_per_key
from waymark.operators.skew import KeyProfile, lookup_join
from waymark.operators.summaries import count_labels, exact_median, rank_descending
from waymark.operators.temporal import (
    asof_join_forward,
    aggregate_interval_events,
    asof_join_backward,
)


def generate_keyed_timestamps(count: int, seed: int) -> list[tuple]:
    rng = Random(seed)
    timestamps = [None, *map(day, range(12))]
    keys = [1] * 18 + [None] * 9 + [*range(2, 20)]
    return [
        (rng.choice(keys), rng.choice(timestamps), row_id) for row_id in range(count)
    ]


ROWS = generate_keyed_timestamps(150, seed=1)
EVENTS = generate_keyed_timestamps(150, seed=2)
ROW_SCHEMA = "key bigint, at timestamp_ntz, id bigint"
EVENT_SCHEMA = "key bigint, event_at timestamp_ntz, event_id bigint"


def get_matching_events(key, predicate) -> list[tuple]:
    return sorted(
        (ts, event_id)
        for event_key, ts, event_id in EVENTS
        if key and event_key == key and ts and predicate(ts)
    )


def test_detects_hot_keys_including_null(spark, splitting):
    df = make_df(spark, ROW_SCHEMA, ROWS)
    profile = KeyProfile(df.select("key"))
    part_counts = dict(
        collect_sorted_rows(
            df.filter(profile.is_hot(["key"]))
            .select("key", profile.part_count(["key"]))
            .distinct()
        )
    )
    assert part_counts.keys() == {None, 1} and part_counts[1] > part_counts[None] > 1
    assert not KeyProfile(df.select("id")).parts


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_adds_no_shuffle_without_hot_keys(spark, splitting, how):
    facts = make_df(spark, ROW_SCHEMA, ROWS).groupBy("id").count()
    dimension = make_df(spark, ROW_SCHEMA, EVENTS).groupBy("id").agg(F.max("at"))
    plan = (
        lookup_join(facts, dimension, ["id"], how)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 2


def test_running_materializes_only_hot_key_rows(spark, splitting, monkeypatch):
    materialized = []
    monkeypatch.setattr(
        "waymark.operators.running.materialize",
        lambda df: materialized.append(df) or df,
    )
    running(
        make_df(spark, ROW_SCHEMA, ROWS), ["key"], ["id"], earlier=sum_before(lit(1))
    )
    assert [
        collect_sorted_rows(df.select("key").distinct()) for df in materialized
    ] == [[(None,), (1,)]]


def test_running_by_range_spans_all_rows_without_partition_keys(spark, splitting):
    result = running_by_range(
        make_df(spark, ROW_SCHEMA, ROWS), [], ["id"], earlier=sum_before(lit(1))
    )
    assert collect_sorted_rows(result, "id", "earlier") == [
        (row_id, row_id) for row_id in range(len(ROWS))
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, splitting, how):
    facts = make_df(spark, ROW_SCHEMA, ROWS + ROWS[:10])
    dimension = make_df(
        spark,
        "key bigint, name string",
        [(1, "a"), (1, "b"), (None, "c"), (5, "d"), (99, "e")],
    )
    assert collect_sorted_rows(
        lookup_join(facts, dimension, ["key"], how)
    ) == collect_sorted_rows(facts.join(dimension, ["key"], how))


def test_lookup_join_matches_hot_keys_across_integer_types(spark, splitting):
    facts = make_df(spark, ROW_SCHEMA, ROWS)
    dimension = make_df(spark, "key int, name string", [(1, "a")])
    assert collect_sorted_rows(
        lookup_join(facts, dimension, ["key"])
    ) == collect_sorted_rows(facts.join(dimension, ["key"], "left"))


def test_first_per_key(spark):
    df = make_df(
        spark,
        "key bigint, value bigint",
        [(1, 2), (1, None), (1, 3), (None, 4), (None, 4)],
    )
    assert collect_sorted_rows(
        first_per_key(df, ["key"], [asc_nulls_last("value")])
    ) == [(None, 4), (1, 2)]


def test_running_aggregates(spark, either_strategy):
    rows = [
        (key, row_id, None if row_id % 7 == 0 else row_id * 37 % 101)
        for key, _, row_id in ROWS
    ]
    value = col("value")
    result = running(
        make_df(spark, "key bigint, id bigint, value bigint", rows),
        ["key"],
        ["id"],
        a=sum_before(value),
        b=sum_after(value),
        c=max_before(value),
        d=min_after(value),
    )
    expected = []
    for key, row_id, row_value in rows:
        before = [
            value
            for other_key, other_id, value in rows
            if other_key == key and other_id < row_id and value is not None
        ]
        after = [
            value
            for other_key, other_id, value in rows
            if other_key == key and other_id > row_id and value is not None
        ]
        extremes = max(before, default=None), min(after, default=None)
        expected.append((key, row_id, row_value, sum(before), sum(after), *extremes))
    assert_same_rows(collect_sorted_rows(result), expected)


@pytest.mark.parametrize("strict", [True, False])
def test_asof_joins(spark, either_strategy, strict):
    join_args = (
        make_df(spark, ROW_SCHEMA, ROWS),
        make_df(spark, EVENT_SCHEMA, EVENTS),
        ["key"],
        "at",
        "event_at",
    )
    expected_backward, expected_forward = [], []
    for key, ts, row_id in ROWS:
        earlier = get_matching_events(
            key,
            lambda event_ts: ts and (event_ts < ts or event_ts == ts and not strict),
        )
        later = get_matching_events(
            key,
            lambda event_ts: ts and (event_ts > ts or event_ts == ts and not strict),
        )
        expected_backward.append((key, ts, row_id, *max(earlier, default=(None, None))))
        expected_forward.append((key, ts, row_id, *min(later, default=(None, None))))
    assert_same_rows(
        collect_sorted_rows(asof_join_backward(*join_args, strict=strict)),
        expected_backward,
    )
    assert_same_rows(
        collect_sorted_rows(asof_join_forward(*join_args, strict=strict)),
        expected_forward,
    )


@pytest.mark.parametrize("include_start", [True, False])
def test_aggregate_interval_events_handles_open_empty_and_reversed_intervals(
    spark, either_strategy, include_start
):
    intervals = [
        (*row, end)
        for row, (_, end, _) in zip(ROWS, generate_keyed_timestamps(len(ROWS), seed=3))
    ]
    result = aggregate_interval_events(
        make_df(spark, f"{ROW_SCHEMA}, until timestamp_ntz", intervals),
        make_df(spark, EVENT_SCHEMA, EVENTS),
        ["key"],
        "at",
        "until",
        "event_at",
        include_start=include_start,
    )
    expected = []
    for key, start, row_id, end in intervals:
        later = get_matching_events(
            key, lambda ts: start and (ts > start or ts == start and include_start)
        )
        matched = [event for event in later if end is None or event[0] < end]
        expected.append(
            (
                row_id,
                len(matched),
                *((matched[0][1], matched[-1][1]) if matched else (None, None)),
            )
        )
    assert (
        collect_sorted_rows(result, "id", "events", "first.event_id", "last.event_id")
        == expected
    )


def test_count_labels_includes_unlabelled_rows_in_group_total(spark):
    df = make_df(
        spark,
        "month int, labels array<string>",
        [(1, ["a", "b"]), (1, ["a"]), (1, []), (2, [])],
    )
    nonzero_counts = [(1, "a", 2, 3), (1, "b", 1, 3)]
    assert (
        collect_sorted_rows(count_labels(df, "labels", "label", ["month"]))
        == nonzero_counts
    )
    zero_counts = [(2, "a", 0, 1), (2, "b", 0, 1)]
    assert (
        collect_sorted_rows(count_labels(df, "labels", "label", ["month"], zeros=True))
        == nonzero_counts + zero_counts
    )


def test_medians_and_ranks(spark, either_strategy):
    rows = [(key, row_id * 37 % 41) for key, _, row_id in ROWS if key]
    df = make_df(spark, "key bigint, value bigint", rows)
    medians = {
        (key, float(median(value for other_key, value in rows if other_key == key)))
        for key, _ in rows
    }
    ranks = [
        (
            key,
            row_value,
            1
            + sum(other_key == key and value > row_value for other_key, value in rows),
        )
        for key, row_value in rows
    ]
    assert collect_sorted_rows(exact_median(df, ["key"], "value", "median")) == sorted(
        medians
    )
    assert collect_sorted_rows(rank_descending(df, ["key"], "value", "rank")) == sorted(
        ranks
    )


def test_connected_components_of_long_chains_and_large_stars(spark, either_strategy):
    ids = Random(4).sample(range(-1000, 1000), 403)
    chain = [
        (node, index // 2, (index + 1) // 2) for index, node in enumerate(ids[:200])
    ]
    star = [(node, 5000, None) for node in ids[200:400]]
    # Neither nulls nor equal values in different columns create an edge.
    isolated = [
        (ids[400], None, None),
        (ids[401], None, None),
        (ids[402], None, 5000),
        (ids[402], None, 5000),
    ]
    df = make_df(spark, "id bigint, x bigint, y bigint", chain + star + isolated)
    components = [ids[:200], ids[200:400], *([node] for node in ids[400:])]
    expected = sorted(
        (node, min(component), len(component))
        for component in components
        for node in component
    )
    assert collect_sorted_rows(group_by_shared_values(df, "id", ["x", "y"])) == expected


def test_finds_roots_of_deep_and_wide_trees(spark, either_strategy):
    rng = Random(5)
    ids = rng.sample(range(10_000), 400)
    parents, expected = {}, {}
    for index, node in enumerate(ids):
        previous = ids[index - 1] if index else None
        parents[node] = (
            previous
            if index < 100
            else rng.choice([None, ids[50], rng.choice(ids[:index])])
        )
        root, depth = expected.get(parents[node], (node, -1))
        expected[node] = root, depth + 1
    result = find_tree_roots(
        make_df(spark, "id bigint, parent bigint", parents.items()), "id", "parent"
    )
    assert collect_sorted_rows(result) == sorted(
        (node, *root_and_depth) for node, root_and_depth in expected.items()
    )


def test_find_tree_roots_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="loop"):
        find_tree_roots(
            make_df(spark, "id bigint, parent bigint", [(1, 2), (2, 1)]), "id", "parent"
        )


@pytest.fixture(params=["different rows", "exact copies"])
def lopsided(request, spark, splitting):
    """Return a skewed DataFrame in which two thirds of the rows share the same key and timestamp."""
    key = when(col("id") < 20_000, 0).otherwise(col("id"))
    row_id = key if request.param == "exact copies" else col("id")
    ts = lit("2021-01-02").cast("timestamp_ntz")
    return spark.range(30_000, numPartitions=96).select(
        key.alias("key"), ts.alias("at"), row_id.alias("id")
    )


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_lookup_join_spreads_hot_key_across_partitions(spark, lopsided):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert (
            largest_task_share(
                lookup_join(lopsided, spark.range(30_000).toDF("key"), ["key"])
            )
            < 0.2
        )


def test_asof_join_spreads_hot_key_across_partitions(spark, lopsided):
    events = make_df(spark, EVENT_SCHEMA, [(0, day(-400), 1)])
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined = asof_join_backward(lopsided, events, ["key"], "at", "event_at")
        assert largest_task_share(joined) < 0.2
        assert joined.filter("event_id = 1").count() == 20_000


def test_shuffle_output_loss_does_not_drop_or_duplicate_rows(spark, lopsided):
    rows = (
        lookup_join(lopsided, spark.range(30_000).toDF("key"), ["key"])
        .select("id")
        .toLocalIterator()
    )
    first_row = next(rows)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert Counter([first_row, *rows]) == Counter(lopsided.select("id").collect())
