"""Tests for hash-tree shard assignment and slot numbering."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import collect_sorted_rows
from tests.llm.corpora import corpus
from waymark.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    compute_shard_number,
    write_shards,
)

NUM_IDS = 60_000
ROWS = [
    *((doc_id, f"text {doc_id}") for doc_id in range(400)),
    *[(None, None)] * 200,
    (1, ""),
    (1, "x" * 10**6),
]


def count_shard_moves(spark, old_tree: list[Shard], new_tree: list[Shard]) -> Counter:
    grouped = spark.range(NUM_IDS).groupBy(
        *(
            compute_shard_number(col("id"), tree).alias(f"in{i}")
            for i, tree in enumerate((old_tree, new_tree))
        )
    )
    return Counter({(old, new): count for old, new, count in grouped.count().collect()})


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = [
        Shard(0, "east", "a", 1),
        Shard(1, "east", "a", 2),
        Shard(2, "east", "b", 3),
        Shard(7, "west", "a", 4),
    ]
    fractions = {
        old: count / NUM_IDS
        for (old, _), count in count_shard_moves(
            spark, [*tree, Shard(9, "north", "a", 0)], tree[::-1]
        ).items()
    }
    assert fractions == pytest.approx({0: 0.1, 1: 0.2, 2: 0.3, 7: 0.4}, abs=0.01)


def test_adding_shard_moves_rows_only_to_new_shard(spark):
    moves = {
        pair: count
        for pair, count in count_shard_moves(
            spark, build_uniform_tree(8), build_uniform_tree(9)
        ).items()
        if pair[0] != pair[1]
    }
    assert moves.keys() == {(old, 8) for old in range(8)}
    assert sum(moves.values()) / NUM_IDS == pytest.approx(1 / 9, abs=0.01)


def test_increasing_shard_weight_moves_rows_only_to_reweighted_subtrees(spark):
    tree = build_uniform_tree(8)
    for old, new in count_shard_moves(
        spark, tree, [tree[0]._replace(weight=3), *tree[1:]]
    ):
        # Where the old and new paths first diverge, the new subtree must contain shard 0.
        subtree_size = next(
            (size for size in (4, 2, 1) if old // size != new // size), None
        )
        assert subtree_size is None or new // subtree_size == 0


def test_slots_are_contiguous_and_independent_of_partitioning(spark, either_strategy):
    docs = corpus(spark, ROWS)
    sharded_df = assign_shards(docs, build_uniform_tree(8))
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    assignments = collect_sorted_rows(sharded_df, "shard", "slot", "doc_id", "text")
    sizes = Counter(shard for shard, *_ in assignments)
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(8) for slot in range(sizes[shard])
    ]
    assert (
        collect_sorted_rows(
            assign_shards(docs.repartition(5), build_uniform_tree(8)),
            "shard",
            "slot",
            "doc_id",
            "text",
        )
        == assignments
    )


def test_writes_each_shard_in_slot_order(spark, tmp_path):
    write_shards(corpus(spark, ROWS[:400]), build_uniform_tree(3), f"{tmp_path}/out")
    slots_by_shard = [
        [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        for shard_dir in Path(tmp_path, "out").glob("shard=*")
    ]
    assert len(slots_by_shard) == 3 and sum(map(len, slots_by_shard)) == 400
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


def test_accepts_empty_input_and_rejects_empty_tree(spark):
    assert assign_shards(corpus(spark, []), build_uniform_tree(1)).isEmpty()
    with pytest.raises(ValueError, match="weight"):
        compute_shard_number(lit(1), [])
