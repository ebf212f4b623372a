"""Counts, proportions, ranks and medians for report tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    lit,
    map_from_entries,
    map_keys,
    struct,
    try_element_at,
    when,
)

from waymark.operators.running import running, sum_after, sum_before
from waymark.operators.skew import lookup_join


def count_labels(
    df: DataFrame,
    array_col: str,
    label_col: str,
    keys: Sequence[str] = (),
    *,
    zeros: bool = False,
    **conditions: Column
) -> DataFrame:
    """Count the rows per label in the array column ``array_col``, in a single pass.

    Returns ``keys``, ``label_col``, its ``count``, the group's ``total`` row count (including unlabelled rows),
    and an additional count for each of ``conditions``. With ``zeros``, each group includes every label found in
    any group, with missing counts set to zero. Label cardinality must be bounded, since window functions run
    over the per-label counts.
    """
    # Add a null label to every row, so that the count for the null label is the group total.
    exploded = df.withColumn(
        label_col, explode(concat(array(lit(None).cast("string")), array_col))
    )
    count_exprs = {"count": F.count("*")} | {
        name: count_if(condition) for name, condition in conditions.items()
    }
    label_counts = exploded.groupBy(*keys, label_col).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    if not zeros:
        return label_counts.withColumn(
            "total", F.max("count").over(Window.partitionBy(*keys))
        ).dropna(subset=[label_col])

    map_entry = when(
        col(label_col).isNotNull(), struct(label_col, struct(*count_exprs))
    )
    groups = label_counts.groupBy(*keys).agg(
        F.max("count").alias("total"),
        map_from_entries(collect_list(map_entry)).alias("_found"),
    )
    all_labels = array_distinct(
        flatten(collect_set(map_keys("_found")).over(Window.partitionBy()))
    )
    densified = groups.withColumn("_labels", all_labels).withColumn(
        label_col, explode("_labels")
    )
    counts = try_element_at("_found", label_col)
    return densified.select(
        *keys,
        label_col,
        *(coalesce(counts[name], lit(0)).alias(name) for name in count_exprs),
        "total"
    )


def rank_descending(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the descending rank of ``value_col`` per group, with gaps after ties. Scales to groups of any size."""
    histogram = df.groupBy(*keys, value_col).count()
    cumulative = running(histogram, keys, [value_col], _larger=sum_after(col("count")))
    ranks = cumulative.select(
        *keys, value_col, (col("_larger") + 1).cast("int").alias(output_col)
    )
    return lookup_join(df, ranks, [*keys, value_col]).select(*df.columns, output_col)


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of ``value_col`` per group, as a double.

    Spark's built-in ``median`` collects a group's distinct values in a single task. That is fine for
    low-cardinality values such as day counts; use this for high-cardinality values such as amounts.
    """
    histogram = df.dropna(subset=[value_col]).groupBy(*keys, value_col).count()
    count = col("count")
    cumulative = running(
        histogram,
        keys,
        [value_col],
        df,
        _below=sum_before(count),
        _above=sum_after(count),
    )
    middle_values = cumulative.filter(F.abs(col("_below") - col("_above")) <= count)
    return middle_values.groupBy(*keys).agg(
        avg(value_col).cast("double").alias(output_col)
    )
