"""Tests for positional index search, checked against a brute-force sliding-window scan."""

import pytest

from tests.builders import FORCE_DISTRIBUTED_CONF, make_df, settings
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import corpus, generate_random_texts, prose, rows_match
from waymark.llm.decontamination import drop_contaminated, find_contamination
from waymark.llm.phrase_index import (
    BROADCAST_PHRASE_BYTES,
    build_index,
    find_phrases,
    store_phrases,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize(
    "plan",
    [{}, FORCE_DISTRIBUTED_CONF | {BROADCAST_PHRASE_BYTES: "0"}],
    ids=["broadcast", "shuffled"],
)
def test_contamination_matches_brute_force(spark, plan):
    fragments = ["a ", "A,", "b-", "É ", "é ", "7_", "\n", "k ", "\u212a "]
    quote = prose(1, 30)
    items = [
        *enumerate(generate_random_texts(fragments, 25, 12, seed=2)),
        (100, quote),
        (100, quote),
        (None, "only here"),
        (101, None),
        (102, "?!"),
    ]
    texts = [
        None,
        "",
        "...",
        "only HERE",
        f"{prose(2, 60_000)} {quote}",
        quote.upper(),
        *generate_random_texts(fragments, 200, 25),
    ]
    rows = [
        *enumerate(texts),
        (None, quote),
        (None, "clean"),
        (0, quote),
        *[(500, quote[20:])] * 30,
    ]
    with settings(spark, plan):
        contamination_df = find_contamination(
            corpus(spark, rows), make_df(spark, BENCHMARK_SCHEMA, items), window=4
        )
        actual = contamination_df.select(
            "doc_id", "n_words", "n_hit", "item_ids", "contaminated", "_key"
        ).collect()
    expected = brute_force.compute_contamination([text for _, text in rows], items, 4)
    assert rows_match(
        actual,
        [(row[0], *stats, stats[1] > 0, "mine") for row, stats in zip(rows, expected)],
    )


def test_full_index_supports_phrase_and_proximity_search(spark):
    texts = [
        "x the rare cat sat",
        "the rare old cat sat",
        "the rare sat cat",
        "the rare x x x cat sat",
        "the cat sat",
    ]
    postings = build_index(corpus(spark, enumerate(texts)))
    phrases = store_phrases(
        make_df(
            spark,
            "phrase int, terms array<string>",
            [(1, "the rare cat sat".split()), (2, ["dog"])],
        )
    )
    assert collect_sorted_rows(
        find_phrases(postings, phrases), "doc_key", "phrase", "start", "distance"
    ) == [(0, 1, 1, 0)]
    assert collect_sorted_rows(
        find_phrases(postings, phrases, slop=2), "doc_key", "distance"
    ) == [(0, 0), (1, 1), (2, 1)]


def test_nine_word_overlap_with_long_item_is_not_contamination(spark):
    words = prose(1, 20).split()
    docs = corpus(
        spark, [(1, " ".join(words[3:13])), (2, " ".join(words[3:12])), (None, None)]
    )
    clean_df = drop_contaminated(
        docs, make_df(spark, BENCHMARK_SCHEMA, [(1, " ".join(words))])
    )
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df, "doc_id") == [(None,), (2,)]


def test_handles_empty_benchmark_or_corpus(spark):
    contamination_df = find_contamination(
        corpus(spark, [(1, "a b")]), make_df(spark, BENCHMARK_SCHEMA, [])
    )
    assert collect_sorted_rows(
        contamination_df, "n_words", "n_hit", "contaminated"
    ) == [(2, 0, False)]
    assert find_contamination(
        corpus(spark, []), make_df(spark, BENCHMARK_SCHEMA, [(1, "a")])
    ).isEmpty()
