"""Test prefix token counts against re-encoding each prefix with the reference tokenizer library."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    TOKENIZER_EDGE_CASES,
    corpus,
    generate_random_texts,
    prose,
    rows_match,
)
from waymark.llm.token_counts import (
    count_tokens,
    longest_prefix_within,
    get_prefix_token_count,
)


def test_prefix_counts_match_reference_tokenizer(spark, tokenizer_path, encode):
    texts = [
        *generate_random_texts(TOKENIZER_EDGE_CASES, 4000, 7),
        prose(1, 150),
        "=" * 300,
        " " * 200,
        "1234567890" * 20,
    ]
    budgets = [0, 1, 3, 10]
    counts_df = count_tokens(
        corpus(spark, enumerate(texts)), tokenizer_path, budgets, keep_table=True
    )
    prefix_col = col("prefix_tokens")
    lookup_cols = {
        "fit": longest_prefix_within(prefix_col, lit(3)),
        "head": get_prefix_token_count(prefix_col, lit(5)),
    }
    for row in counts_df.withColumns(lookup_cols).collect():
        counts = [len(encode(row.text[:length])) for length in range(len(row.text) + 1)]
        assert (row.prefix_tokens, row.n_tokens) == (counts[1:], counts[-1]), row.text
        max_lengths = [
            max(length for length, count in enumerate(counts) if count <= budget)
            for budget in budgets
        ]
        assert (row.fitting_chars, row.fit, row.head) == (
            max_lengths,
            max_lengths[2],
            counts[:6][-1],
        )


def test_handles_edge_case_rows_and_long_texts(spark, tokenizer_path, encode):
    rows = [
        (1, None),
        (2, ""),
        (None, "twice"),
        (None, "twice"),
        (3, prose(2, 400_000)),
        (4, "ab" * 50_000),
    ]
    actual = (
        count_tokens(corpus(spark, rows), tokenizer_path)
        .select("doc_id", "n_tokens", "count")
        .collect()
    )
    assert rows_match(
        actual, [(doc_id, len(encode(text)), "mine") for doc_id, text in rows]
    )
    assert count_tokens(corpus(spark, []), tokenizer_path).isEmpty()


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_path, tmp_path):
    content = Path(tokenizer_path).read_text(encoding="utf-8")
    (tmp_path / "other.json").write_text(
        content.replace("ByteLevel", "Whitespace", 1), encoding="utf-8"
    )
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(corpus(spark, []), f"{tmp_path}/other.json")
