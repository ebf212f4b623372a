"""Row deduplication and filtering operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, lit, when

_MAX_KEY_RANGES = 64


def first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``.

    Spark applies the limit before the shuffle as well, so a hot key shuffles only one row per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns without predicate pushdown.

    Spark pushes a regular filter below the projection, which evaluates those columns twice. It cannot push
    down an explode, so this filters with one that yields either one row or none.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def build_key_range_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a pushdown predicate from a few ranges that cover every integer ``key`` in ``keys_df``.

    This enables data skipping on files sorted by the key. Callers must still join on the key, since the
    ranges also match other keys unless ``keys_df`` has very few.
    """
    non_null_keys = keys_df.select(key).dropna()
    ranges = non_null_keys.distinct().select(key, key).take(_MAX_KEY_RANGES + 1)
    if len(ranges) > _MAX_KEY_RANGES:
        min_key, max_key = non_null_keys.agg(F.min(key), F.max(key)).first()
        bucket = expr(f"{key} DIV {(max_key - min_key) // _MAX_KEY_RANGES + 1}").alias(
            "part"
        )
        ranges = (
            non_null_keys.groupBy(bucket)
            .agg(F.min(key), F.max(key))
            .drop("part")
            .collect()
        )
    return expr(
        " OR ".join(f"({key} >= {low}L AND {key} <= {high}L)" for low, high in ranges)
        or "false"
    )
