"""Connected components and tree roots for graphs of any depth.

Both algorithms are iterative. Spark splits the unresolved part of the graph into partitions of bounded size,
each task compresses the paths in its partition with NumPy, and a shuffle merges the results. The iteration count
is logarithmic in the longest path. Each iteration is materialized, so losing an executor costs at most one.

The task functions are nested so that they are serialized by value and executors need only NumPy and Arrow.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    xxhash64,
)

from waymark.operators.skew import lookup_join, get_shuffle_partitions
from waymark.sources.scratch import materialize

GRAPH_ROWS_PER_TASK = "spark.waymark.graphRowsPerTask"
_DEFAULT_ROWS_PER_TASK = 1_000_000
# Smaller partitions would cost more in extra iterations than they gain in parallelism.
_MIN_ROWS_PER_TASK = 50_000


def group_by_shared_values(
    df: DataFrame, node_col: str, link_cols: Sequence[str]
) -> DataFrame:
    """Group the ids in ``node_col`` that are connected through equal, non-null values in any of ``link_cols``.

    Returns each id with its ``group_id`` (the smallest id in the group) and ``group_size``.
    """
    star_edges = []
    for link_col in link_cols:
        # Connect nodes that share a value to the smallest id among them, to avoid generating all pairs.
        node_values = df.select(node_col, link_col).dropna()
        hubs = node_values.groupBy(link_col).agg(
            F.min(node_col).alias("hub"), F.max(node_col).alias("_last")
        )
        shared_values = hubs.filter("hub != _last").select(link_col, "hub")
        star_edges.append(
            lookup_join(node_values, shared_values, [link_col], "inner").select(
                "hub", node_col
            )
        )
    components = connected_components(reduce(DataFrame.union, star_edges))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    node_groups = lookup_join(
        components, groups, ["component"], "inner"
    ).withColumnRenamed("node", node_col)
    return (
        df.select(node_col)
        .distinct()
        .join(node_groups, node_col, "left")
        .select(
            node_col,
            coalesce("group_id", node_col).alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its ``component``, the id of an arbitrary member.

    ``edges`` has two bigint columns. Each iteration contracts every partition-local component to a single root.
    A node that appears in several partitions links its roots, and those links are the next iteration's edges.
    Root priorities are randomized on each iteration, which eliminates at least a quarter of the nodes.
    """
    edges = materialize(edges.toDF("a", "b").filter("a != b").distinct())
    levels = []
    while edge_count := edges.count():
        if _compute_num_partitions(edges, edge_count) == 1:
            # The remaining edges fit in one partition, so its roots are final.
            levels.append(
                materialize(
                    _contract_partitions(edges.repartition(1), len(levels)).toDF(
                        "node", "component"
                    )
                )
            )
            break
        local_roots = _contract_partitions(
            _range_partition(edges, edge_count, ["a", "b"]), seed=len(levels)
        )
        # A node has at most one root per partition.
        level = materialize(
            local_roots.groupBy("node").agg(
                array_sort(collect_set("root")).alias("roots")
            )
        )
        levels.append(level.select("node", col("roots")[0].alias("component")))
        root_edges = level.filter("size(roots) > 1").select(
            col("roots")[0].alias("a"), explode("roots").alias("b")
        )
        edges = root_edges.filter("a != b").distinct()

    labels = levels.pop() if levels else edges.toDF("node", "component")
    for level in reversed(levels):
        merged = lookup_join(level, labels.toDF("component", "merged"), ["component"])
        labels = materialize(
            merged.select("node", coalesce("merged", "component").alias("component"))
        )
    return labels


def find_tree_roots(
    nodes: DataFrame, node_col: str, parent_col: str, locality: Sequence[str] = ()
) -> DataFrame:
    """Return the ``root`` and ``depth`` of each node in a forest.

    Every non-null parent must itself be a node. ``locality`` lists sort columns that tend to co-locate
    nodes of the same tree, which lets the first iteration resolve most trees.
    """
    paths = nodes.select(
        col(node_col).alias("node"),
        coalesce(parent_col, node_col).alias("ancestor"),
        col(parent_col).isNotNull().cast("bigint").alias("depth"),
        col(parent_col).isNull().alias("rooted"),
        *locality,
    )
    path_count = nodes.count()
    order_by = [*locality, "node"]
    resolved = []
    # Each iteration at least doubles the length of the unresolved paths.
    for _ in range(path_count.bit_length() + 1):
        paths = materialize(
            _compress_paths(
                _range_partition(paths, path_count, order_by).select(
                    "node", "ancestor", "depth", "rooted"
                )
            )
        )
        resolved.append(paths.filter("rooted"))
        unresolved = paths.filter("NOT rooted")
        if not (path_count := unresolved.count()):
            return (
                reduce(DataFrame.union, resolved)
                .drop("rooted")
                .toDF(node_col, "root", "depth")
            )
        ancestor_paths = reduce(DataFrame.union, resolved, unresolved).toDF(
            "ancestor", "further", "steps", "arrives"
        )
        paths = lookup_join(
            unresolved, ancestor_paths, ["ancestor"], "inner"
        ).selectExpr(
            "node", "further AS ancestor", "depth + steps AS depth", "arrives AS rooted"
        )
        order_by = ["node"]
    raise ValueError(f"Following {parent_col} leads into a loop")


def _compute_num_partitions(df: DataFrame, row_count: int) -> int:
    spark = df.sparkSession
    min_partitions = row_count / int(
        spark.conf.get(GRAPH_ROWS_PER_TASK, str(_DEFAULT_ROWS_PER_TASK))
    )
    target_parallelism = min(
        get_shuffle_partitions(spark), row_count / _MIN_ROWS_PER_TASK
    )
    return math.ceil(max(1, min_partitions, target_parallelism))


def _range_partition(
    df: DataFrame, row_count: int, order_by: Sequence[str]
) -> DataFrame:
    return df.repartitionByRange(_compute_num_partitions(df, row_count), *order_by)


def _contract_partitions(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the root of its partition-local component: the member with the lowest random priority."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (partition := list(batches)):
            return
        a, b, priority_a, priority_b = (
            column.to_numpy() for column in pa.Table.from_batches(partition).columns
        )
        ids, first_idx, endpoints = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        priority_order = np.argsort(np.concatenate([priority_a, priority_b])[first_idx])
        ids = ids[priority_order]
        endpoints = np.argsort(priority_order)[endpoints].reshape(2, -1)
        root = np.arange(len(ids))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(root, next_root := root[root]):
                root = next_root
            endpoints = root[endpoints]
        yield pa.record_batch({"node": ids, "root": ids[root]})

    priorities = (
        xxhash64(lit(seed), endpoint).alias(f"priority_{endpoint}")
        for endpoint in ("a", "b")
    )
    return edges.select("a", "b", *priorities).mapInArrow(
        contract_partition, "node bigint, root bigint"
    )


def _compress_paths(paths: DataFrame) -> DataFrame:
    """Compress each path by pointer jumping while its ancestor's path is in the same partition."""

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (partition := list(batches)):
            return
        table = pa.Table.from_batches(partition).sort_by("node")
        node, ancestor, depth, rooted = (
            column.to_numpy().copy() for column in table.columns
        )
        active_idx = np.flatnonzero(~rooted)
        for _ in range(len(node).bit_length()):
            ancestor_idx = np.searchsorted(node, ancestor[active_idx]).clip(
                max=len(node) - 1
            )
            is_local = node[ancestor_idx] == ancestor[active_idx]
            active_idx = active_idx[is_local]
            ancestor_idx = ancestor_idx[is_local]
            depth[active_idx] += depth[ancestor_idx]
            ancestor[active_idx], rooted[active_idx] = (
                ancestor[ancestor_idx],
                rooted[ancestor_idx],
            )
            active_idx = active_idx[~rooted[active_idx]]
        yield pa.record_batch(
            {"node": node, "ancestor": ancestor, "depth": depth, "rooted": rooted}
        )

    return paths.mapInArrow(
        compress_partition, "node bigint, ancestor bigint, depth bigint, rooted boolean"
    )
