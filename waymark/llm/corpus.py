"""Shared helpers for corpus operators: building document keys and attaching results to documents."""

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    inline,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    pmod,
    shiftright,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from waymark.operators.skew import quoted
from waymark.sources.scratch import materialize

# Composite key identifying a document in intermediate tables. Neither column is ever null, and text_key
# distinguishes different texts that share an id.
KEY_COLUMNS = ["doc_key", "text_key"]

_NULL_ID_SENTINEL = -(2**63)
_MAX_FILTER_WORDS = 2**21


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(column, lit(""))


def key_columns() -> list[Column]:
    """Build the ``KEY_COLUMNS`` expressions from ``doc_id`` and ``text``."""
    doc_key = coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_SENTINEL))
    return [doc_key.alias("doc_key"), F.hash(text_or_empty()).alias("text_key")]


def key_to_doc_id(doc_key: str) -> Column:
    """Convert a document key column back to ``doc_id``."""
    return nullif(col(doc_key), lit(_NULL_ID_SENTINEL))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``KEY_COLUMNS`` and ``text`` for each document."""
    return docs.select(*key_columns(), text_or_empty().alias("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def join_document_results(
    docs: DataFrame,
    results_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join ``results_df`` to ``docs`` and add the columns returned by ``build_columns``.

    ``build_columns`` receives the matching row as a struct, or null. ``results_df`` must be unique on ``KEY_COLUMNS``.
    """
    join_key = unique_column_name(docs, "_key")
    result_col = unique_column_name(docs, "_found")
    result_struct = struct(
        *(name for name in results_df.columns if name not in KEY_COLUMNS)
    )
    keyed_df = results_df.select(
        struct(*KEY_COLUMNS).alias(join_key), result_struct.alias(result_col)
    )
    joined_df = docs.withColumn(join_key, struct(*key_columns())).join(
        keyed_df, join_key, "left"
    )
    return joined_df.withColumns(build_columns(col(result_col))).drop(
        join_key, result_col
    )


def split_by_candidate_keys(
    df: DataFrame,
    keys_df: DataFrame,
    key_cols: Sequence[Column | str] = tuple(KEY_COLUMNS),
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match the materialized ``keys_df`` and rows that definitely do not.

    Only the candidates need to be shuffled for a join. ``key_cols`` are tested against a broadcast Bloom filter over
    the ``KEY_COLUMNS`` of ``keys_df``. Each probe reads one 64-bit word, and the filter is capped at
    ``_MAX_FILTER_WORDS`` words. If the keys would saturate it, every row is returned as a candidate.
    """
    num_keys = keys_df.count()
    if num_keys > 32 * _MAX_FILTER_WORDS:
        return df, df.limit(0)
    num_words = min(num_keys // 6 + 1, _MAX_FILTER_WORDS)
    word_col, bits_col, hash_col = (
        unique_column_name(df, name) for name in ("_word", "_bits", "_hash")
    )
    word_index = pmod(shiftright(hash_col, 24), lit(num_words))
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int({hash_col} >> {shift} & 63))"
            for shift in (0, 6, 12, 18)
        )
    )
    bloom_df = (
        keys_df.select(xxhash64(*KEY_COLUMNS).alias(hash_col))
        .groupBy(word_index.alias(word_col))
        .agg(bit_or(mask).alias(bits_col))
    )
    probed_df = df.withColumn(hash_col, xxhash64(*key_cols)).join(
        broadcast(bloom_df), word_index == col(word_col), "left"
    )
    is_candidate = col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.filter(is_candidate).drop(
        word_col, bits_col, hash_col
    ), probed_df.filter(~is_candidate).drop(word_col, bits_col, hash_col)


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_df`` on ``KEY_COLUMNS``. Most retained rows bypass the shuffle."""
    join_key = unique_column_name(docs, "_key")
    keys_df = materialize(excluded_df.select(*KEY_COLUMNS).distinct())
    candidates_df, unmatched_df = split_by_candidate_keys(docs, keys_df, key_columns())
    excluded_keys_df = keys_df.select(struct(*KEY_COLUMNS).alias(join_key))
    false_positives_df = candidates_df.withColumn(
        join_key, struct(*key_columns())
    ).join(excluded_keys_df, join_key, "left_anti")
    return unmatched_df.union(false_positives_df.drop(join_key))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct expression into top-level columns.

    Wrapping it in a generator makes Spark evaluate it only once, even if downstream steps filter on its fields.
    """
    field_names = {
        name.lower() for name in df.select(struct_col).schema[0].dataType.names
    }
    return df.select(
        *(quoted(name) for name in df.columns if name.lower() not in field_names),
        inline(array(struct_col)),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda x: body(x))[0]


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII input uses the much faster ``lower``."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
