"""Sharding by hierarchical weighted rendezvous hashing.

A document is assigned to a region, then a rack, then a shard. At each level, every child gets a score from the
hash of the document id and the child's name, exponentially distributed with the child's weight as the rate, and the
lowest score wins. Each child therefore receives rows in proportion to its weight, and changing weights only moves
rows into or out of the subtrees whose weight changed.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    lit,
    ln,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from waymark.llm.corpus import text_or_empty
from waymark.operators.running import running, sum_before
from waymark.operators.skew import quoted, get_shuffle_partitions

_LEVELS = ("region", "rack", "number")
_BUCKETS_PER_PARTITION = 8


class Shard(NamedTuple):
    """A leaf of the shard tree. The weight of a rack or region is the sum of its shards' weights."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_tree(
    num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build a tree of equally weighted shards, filling racks and regions in order.

    Adding a shard only moves rows into its region, so if it is the region's first shard, rows only move to it.
    """
    racks = ((number, number // shards_per_rack) for number in range(num_shards))
    return [
        Shard(number, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for number, rack in racks
    ]


def compute_shard_number(doc_id: Column, tree: Sequence[Shard]) -> Column:
    """Return the shard number for a document id. Zero-weight shards receive no rows."""
    if len({shard.number for shard in tree}) < len(tree) or any(
        shard.weight < 0 for shard in tree
    ):
        raise ValueError("Shards need distinct numbers and weights of zero or more")
    if not (active_shards := sorted(shard for shard in tree if shard.weight)):
        raise ValueError("At least one shard must have a weight")
    return _select_shard(xxhash64(doc_id.cast("bigint")), active_shards, _LEVELS)


def assign_shards(docs: DataFrame, tree: Sequence[Shard]) -> DataFrame:
    """Add each row's ``shard``, which depends only on ``doc_id`` and the tree, and its ``slot`` within that shard.

    Slots are contiguous, zero-based and ordered by a hash of the id, which also randomizes the shard's row order.
    Rows with the same id, including null, get the same shard and consecutive slots. No text column is required.

    To avoid processing a whole shard in one task, each shard is split into hash ranges that are numbered in
    parallel. The range sizes come from a count that reads only the ids.
    """
    num_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    sort_key = xxhash64(lit("slot"), col("doc_id").cast("bigint"))
    bucketed = docs.drop("shard", "slot").select(
        compute_shard_number(col("doc_id"), tree).alias("shard"),
        shiftright(sort_key, 64 - max(1, num_buckets // len(tree)).bit_length()).alias(
            "bucket"
        ),
        sort_key.alias("order"),
        struct("*").alias("row"),
    )
    preceding = (
        Window.partitionBy("shard")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sizes = bucketed.groupBy("shard", "bucket").count()
    offsets = sizes.select(
        "shard",
        "bucket",
        coalesce(F.sum("count").over(preceding), lit(0)).alias("first"),
    )

    scalar_columns = (
        quoted(name)
        for name, dtype in docs.drop("shard", "slot").dtypes
        if "<" not in dtype and dtype != "variant"
    )
    with_tiebreaker = bucketed.withColumn(
        "tie", xxhash64(*(f"row.{name}" for name in scalar_columns))
    )
    ranked = running(
        with_tiebreaker, ["shard", "bucket"], ["order", "tie"], rank=sum_before(lit(1))
    )
    # Safe to broadcast: there are at most twice as many ranges as buckets or shards, regardless of the row count.
    with_offsets = ranked.join(broadcast(offsets), ["shard", "bucket"], "left")
    return with_offsets.select(
        "row.*", "shard", (col("first") + col("rank")).alias("slot")
    )


def write_shards(docs: DataFrame, tree: Sequence[Shard], output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Reading a shard's files by name gives slot order."""
    sorted_docs = (
        assign_shards(docs, tree)
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)


def stored_size() -> Column:
    """Return the size in bytes of a row's text in a shard: its UTF-8 length plus a separator."""
    return octet_length(text_or_empty()).cast("bigint") + 1


def _select_shard(
    seed: Column, shards: Sequence[Shard], levels: Sequence[str]
) -> Column:
    if len(shards) == 1:
        return lit(shards[0].number)
    children = defaultdict(list)
    for shard in shards:
        children[f"{levels[0]} {getattr(shard, levels[0])}"].append(shard)
    scores = {
        name: _draw_exponential(seed, name) / sum(shard.weight for shard in subtree)
        for name, subtree in children.items()
    }
    candidates = (
        struct(score.alias("time"), lit(name).alias("name"))
        for name, score in scores.items()
    )
    selected = array_min(array(*candidates))["name"]
    branches = [
        (name, _select_shard(seed, subtree, levels[1:]))
        for name, subtree in children.items()
    ]
    return coalesce(
        *(when(selected == name, shard) for name, shard in branches[:-1]),
        branches[-1][1],
    )


def _draw_exponential(seed: Column, name: str) -> Column:
    uniform = (shiftrightunsigned(xxhash64(seed, lit(name)), 11) + 1) / 2.0**53
    return -ln(uniform)
