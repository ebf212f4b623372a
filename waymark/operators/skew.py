"""Hot key detection and a salted many-to-one join for skewed data.

Two session settings tune detection. They affect only how rows are distributed, never the results.

``spark.waymark.smallInputBytes``
    Inputs up to this size fit in one task regardless of skew and are not profiled.
``spark.waymark.hotKeyRows``
    The minimum row count at which a key is worth splitting across tasks.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from copy import copy
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from waymark.operators.selection import build_key_range_filter
from waymark.sources.scratch import materialize

SMALL_INPUT_BYTES = "spark.waymark.smallInputBytes"
HOT_KEY_ROWS = "spark.waymark.hotKeyRows"

_DEFAULTS = {SMALL_INPUT_BYTES: 4 * 2**20, HOT_KEY_ROWS: 50_000}
# Expected number of sampled rows for a key at the hot key threshold. Determines the sampling fraction.
_SAMPLED_ROWS_PER_HOT_KEY = 200


@dataclass(eq=False)
class _KeySample:
    keys: DataFrame
    translate: Callable[[DataFrame], DataFrame] | None
    weight: int
    parts: dict[int, int] | None = None

    def hashes(self, fraction: float) -> DataFrame:
        sampled_df = self.keys.sample(fraction=min(1.0, fraction * self.weight), seed=0)
        keys_df = self.translate(sampled_df) if self.translate else sampled_df
        return keys_df.select(xxhash64(*map(quoted, keys_df.columns)).alias("hash"))


class KeyProfile:
    """A skew profile of the composite key formed by all columns of ``keys_df``.

    Hot keys are detected lazily and cached, so one profile can be reused for every join and window on that key.
    A key is hot when it would fill half of an average shuffle partition. Counts are estimated from a sample,
    which affects only load balancing. ``translate`` maps the sampled rows to the actual keys to profile, and
    ``weight`` is a row count multiplier that accounts for wide columns joined to the rows later.
    """

    def __init__(
        self,
        keys_df: DataFrame,
        translate: Callable[[DataFrame], DataFrame] | None = None,
        weight: int = 1,
    ):
        self._samples = [_KeySample(keys_df, translate, weight)]

    def __or__(self, other: Self) -> Self:
        """Return a combined profile of the keys that are hot in either profile."""
        combined = copy(self)
        combined._samples = self._samples + other._samples
        return combined

    @property
    def parts(self) -> dict[int, int]:
        """The number of salt buckets for each hot key hash: a power of two that scales with its share of rows.

        With P shuffle partitions, a table has at most 2P hot keys and at most 8P salt buckets in total.
        """
        find_hot_keys(self)
        return dict(
            sorted(entry for sample in self._samples for entry in sample.parts.items())
        )

    def is_hot(self, keys: Sequence[str]) -> Column:
        """Return a predicate that is true when the ``keys`` columns contain a hot key."""
        return _key_hash_in(keys, self.parts) if self.parts else lit(False)

    def part_count(self, keys: Sequence[str]) -> Column:
        """Return the number of salt buckets for the key in the ``keys`` columns, or 1 if it is not hot."""
        hashes_by_bucket_count = defaultdict(list)
        for key_hash, num_buckets in self.parts.items():
            hashes_by_bucket_count[num_buckets].append(key_hash)
        return coalesce(
            *(
                when(
                    _key_hash_in(keys, hashes_by_bucket_count[num_buckets]), num_buckets
                )
                for num_buckets in hashes_by_bucket_count
            ),
            lit(1),
        )


# Source for hot key detection: a shared profile, a DataFrame with similar keys, or None to profile the input.
ProfileLike = KeyProfile | DataFrame | None


def find_hot_keys(*profiles: KeyProfile) -> None:
    """Detect and cache the hot keys of all unevaluated profiles in a single Spark job."""
    pending = list(
        dict.fromkeys(
            sample
            for profile in profiles
            for sample in profile._samples
            if sample.parts is None
        )
    )
    if not pending:
        return
    spark = pending[0].keys.sparkSession
    small_input_bytes = _get_int_config(spark, SMALL_INPUT_BYTES)
    hot_key_rows = _get_int_config(spark, HOT_KEY_ROWS)
    max_hot_keys = 2 * get_shuffle_partitions(spark)
    sampled_dfs = [
        sample.hashes(_SAMPLED_ROWS_PER_HOT_KEY / hot_key_rows).withColumn(
            "number", lit(sample_id)
        )
        for sample_id, sample in enumerate(pending)
        if not _input_size_within_limit(sample.keys, small_input_bytes // sample.weight)
    ]
    key_counts = defaultdict(dict)
    if sampled_dfs:
        counts_df = (
            reduce(DataFrame.union, sampled_dfs)
            .groupingSets([["number", "hash"], ["number"]], "number", "hash")
            .count()
        )
        frequent_keys = counts_df.filter(
            col("count") >= min(hot_key_rows, _SAMPLED_ROWS_PER_HOT_KEY)
        )
        # Any key dropped by this limit is smaller than a key that a larger table handles without salting.
        for sample_id, key_hash, count in frequent_keys.orderBy(desc("count")).take(
            len(sampled_dfs) * (max_hot_keys + 1)
        ):
            key_counts[sample_id][key_hash] = count
    for sample_id, sample in enumerate(pending):
        total = key_counts[sample_id].pop(None, 0)
        loads = {
            key_hash: count * max_hot_keys / total
            for key_hash, count in key_counts[sample_id].items()
        }
        sample.parts = {
            key_hash: 2 ** math.ceil(math.log2(2 * load))
            for key_hash, load in loads.items()
            if load >= 1
        }


def resolve_profile(
    df: DataFrame, keys: Sequence[str], profile: ProfileLike = None
) -> KeyProfile:
    """Resolve ``profile`` to a ``KeyProfile``, profiling ``df`` if none is given."""
    if isinstance(profile, KeyProfile):
        return profile
    return KeyProfile((df if profile is None else profile).select(*keys))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions configured for the session."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def compute_salt(df: DataFrame) -> Column:
    """Return a salt column that distributes rows evenly, including exact duplicates.

    The salt depends on a row's content and partition id but not on row order, so a retried task sends
    every row to the same shuffle partition.
    """
    hashable_cols = (
        quoted(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return xxhash64(*hashable_cols, spark_partition_id())


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats dots and other special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    profile: ProfileLike = None,
) -> DataFrame:
    """Join ``facts``, whose join keys may be skewed or null, to a ``dimension`` with few rows per key.

    The dimension is broadcast if its inputs are within the session's broadcast threshold. Without hot keys this is
    a regular join, which preserves existing partitioning. Otherwise each hot key is salted in proportion to its
    share of the facts, and only its dimension rows are replicated. A frequent null is treated like any other hot key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Pass a ``profile`` when ``facts`` is a stream
    or expensive to compute, or when several joins share the key.
    """
    on = list(on)
    if _fits_broadcast(dimension):
        return facts.join(broadcast(dimension), on, how)

    hot_keys = resolve_profile(facts, on, profile)
    # Equal keys of different types hash differently, so the two sides would disagree on which keys are hot.
    if facts.select(on).dtypes != dimension.select(on).dtypes or not hot_keys.parts:
        return facts.join(dimension, on, how)

    salt_col = "_salt"
    while salt_col in map(str.lower, facts.columns):
        salt_col += "_"
    num_buckets = hot_keys.part_count(on)
    salted_facts = facts.withColumn(
        salt_col,
        when(
            num_buckets > 1, pmod(compute_salt(facts), num_buckets).cast("int")
        ).otherwise(0),
    )
    replicated_dimension = dimension.withColumn(
        salt_col, explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_facts.join(replicated_dimension, [*on, salt_col], how).drop(salt_col)


def semi_join(
    df: DataFrame, keys_df: DataFrame, *keys: str, profile: ProfileLike = None
) -> DataFrame:
    """Return the rows of ``df`` whose key occurs in ``keys_df``. Either side may be skewed."""
    keys_df = keys_df.select(*keys)
    if not _fits_broadcast(keys_df):
        # Materialized keys have a known size. If they can be broadcast, ``df`` does not need a shuffle.
        keys_df = materialize(keys_df.distinct())
    return lookup_join(df, keys_df, keys, "left_semi", profile).select(
        *map(quoted, df.columns)
    )


def prune_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prune ``df`` for a join with a batch, keeping at least the rows whose integer ``key`` is in ``keys_df``.

    A large table is scanned only in the matching key ranges, which skips most data if its files are sorted by the key.
    """
    if _fits_broadcast(df):
        return df
    return materialize(
        semi_join(df.filter(build_key_range_filter(keys_df, key)), keys_df, key)
    )


def _key_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    # Build a SQL string, because a Python list would cost one JVM call per literal.
    return expr(
        f"xxhash64({', '.join(map(quoted, keys))}) IN ({', '.join(map(str, hashes))})"
    )


def _fits_broadcast(df: DataFrame) -> bool:
    return _input_size_within_limit(
        df,
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold(),
    )


def _input_size_within_limit(df: DataFrame, limit_bytes: int) -> bool:
    """Return whether the total size of the tables that ``df`` reads is known to be at most ``limit_bytes``."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves().iterator()
    total_bytes = 0
    while total_bytes <= limit_bytes and leaves.hasNext():
        total_bytes += leaves.next().stats().sizeInBytes()
    return total_bytes <= limit_bytes


def _get_int_config(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))
