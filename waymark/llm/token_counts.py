"""Exact token counts for documents and all their prefixes, for use in truncation and token budgets.

Truncating a text to its first n tokens and re-encoding it may not give n tokens, because truncation can change how
the last word is encoded. The table built here holds the exact count for every prefix, so no re-encoding is needed.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    get,
    least,
    lit,
    make_valid_utf8,
    size,
    transform,
    when,
)

from waymark.llm.byte_bpe import Vocabulary, get_offsets_and_data
from waymark.llm.corpus import text_or_empty, with_struct_fields
from waymark.llm.prefix_counts import count_steps
from waymark.llm.tasks import map_sub_batches


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    budgets: Sequence[int] = (),
    keep_table: bool = False,
) -> DataFrame:
    """Add ``n_tokens`` and ``fitting_chars``, the length of the longest prefix that fits each token budget.

    ``tokenizer_path`` is a byte-level BPE file from the ``tokenizers`` library, and the counts match that library's.
    No special tokens are added, but one that appears in the text counts as that token. ``keep_table`` adds
    ``prefix_tokens``, the count after each code point, which can be stored and later passed to
    ``get_prefix_token_count`` and ``longest_prefix_within``.

    Null or empty text has zero tokens and an empty table. Duplicate rows are preserved. No shuffle is needed.
    """
    vocabulary = Vocabulary(docs.sparkSession, tokenizer_path)
    budgets = list(budgets)

    def count_batch(texts: pa.Array) -> pa.Array:
        offsets, data = get_offsets_and_data(count_steps(vocabulary)(texts))
        offsets //= 2
        prefix_counts = [
            np.cumsum(deltas, dtype=np.int32)
            for deltas in np.split(data.view(np.int16), offsets[1:-1])
        ]
        prefix_lengths = [
            [_longest_prefix_length(counts, budget) for budget in budgets]
            for counts in prefix_counts
        ]
        fields = {
            "n_tokens": pa.array(
                [int(counts[-1]) if len(counts) else 0 for counts in prefix_counts],
                pa.int64(),
            ),
            "fitting_chars": pa.array(prefix_lengths, pa.list_(pa.int64())),
        }
        if keep_table:
            fields["prefix_tokens"] = pa.ListArray.from_arrays(
                offsets.astype(np.int32), np.concatenate(prefix_counts)
            )
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    schema = "n_tokens bigint, fitting_chars array<bigint>" + (
        ", prefix_tokens array<int>" if keep_table else ""
    )
    return with_struct_fields(
        docs,
        map_sub_batches(
            docs.sparkSession, count_batch, schema, make_valid_utf8(text_or_empty())
        ),
    )


def get_prefix_token_count(prefix_counts: Column, num_chars: Column) -> Column:
    """Return the token count of a text's first ``num_chars`` code points, given its ``prefix_tokens``."""
    return coalesce(
        get(prefix_counts, least(num_chars, size(prefix_counts)).cast("int") - 1),
        lit(0),
    )


def longest_prefix_within(prefix_counts: Column, budget: Column) -> Column:
    """Return the code point length of the longest prefix within ``budget`` tokens, given a text's ``prefix_tokens``."""
    lengths = transform(
        prefix_counts, lambda count, index: when(count <= budget, index + 1)
    )
    return coalesce(array_max(lengths), lit(0))


def _longest_prefix_length(prefix_counts: np.ndarray, budget: int) -> int:
    # Counts can decrease as a word is completed, so the search cannot stop at the first prefix over budget.
    within_budget = np.flatnonzero(prefix_counts <= budget)
    return int(within_budget[-1]) + 1 if len(within_budget) else 0
