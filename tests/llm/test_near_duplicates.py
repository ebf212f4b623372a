"""Tests for near-duplicate grouping, checked against brute-force pairwise comparison."""

from random import Random

import pytest

from tests.builders import FORCE_DISTRIBUTED_CONF, settings
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    corpus,
    apply_random_edits,
    prose,
    generate_quoted_near_duplicates,
)
from waymark.llm import near_duplicates
from waymark.llm.minhash import MinHash
from waymark.llm.near_duplicates import drop_near_duplicates, find_near_duplicates


def make_numbered_words(start: int, stop: int, prefix: str) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


@pytest.mark.parametrize(
    "plan, crowd", [({}, 6), (FORCE_DISTRIBUTED_CONF, 1)], ids=["usual", "all crowded"]
)
def test_groups_match_brute_force(spark, plan, crowd):
    rng, passage = Random(1), prose(1, 70)
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE\t",
        "É",
        "é",
        "a b c",
        "a b c d",
        "a a a a a",
        "a a a a",
    ]
    texts += [
        apply_random_edits(prose(2, 150), rng, rng.randrange(9)) for _ in range(150)
    ] + [prose(3)] * 100
    texts += [f"{prose(100 + seed, seed % 25 + 1)} {passage}" for seed in range(100)]
    texts += [
        make_numbered_words(start, start + 100, "chain") for start in range(0, 300, 10)
    ]
    # Pairs with Jaccard similarity of exactly 80% (at the threshold) and 79% (just below it).
    texts += [
        make_numbered_words(0, 83, "at"),
        make_numbered_words(0, 103, "at"),
        make_numbered_words(0, 82, "below"),
        make_numbered_words(0, 103, "below"),
    ]
    texts += [prose(4, 50_000), apply_random_edits(prose(4, 50_000), rng, 100)]
    texts += generate_quoted_near_duplicates()
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    with settings(spark, plan):
        groups = collect_sorted_rows(
            find_near_duplicates(corpus(spark, rows), MinHash(shingle_words=4), crowd)
        )
    assert groups == sorted(brute_force.group_near_duplicates(rows, 4))


def test_comparison_count_is_linear_for_quoted_near_duplicates(spark, monkeypatch):
    pair_counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(pairs_df, *args):
        pair_counts.append(pairs_df.toDF("a", "b").distinct().count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    rows = list(enumerate(generate_quoted_near_duplicates()))
    groups_df = find_near_duplicates(corpus(spark, rows), MinHash(shingle_words=4))
    assert collect_sorted_rows(groups_df.filter("kept"), "doc_id") == [
        (0,),
        (50,),
        (150,),
    ]
    assert sum(pair_counts) < 2 * len(rows)


def test_half_band_collision_rate_matches_expected_probability():
    minhash = MinHash(shingle_words=1)

    def count_collisions(prefix: str) -> int:
        left_hashes, right_hashes = (
            minhash.sketch(make_numbered_words(start, start + 90, prefix).encode())[2]
            for start in (0, 10)
        )
        return int((left_hashes == right_hashes).sum())

    counts = [count_collisions(f"p{pair_id}-") for pair_id in range(2000)]
    assert sum(counts) / len(counts) == pytest.approx(
        minhash.collections * 0.8**minhash.hashes_per_collection, rel=0.02
    )
    assert min(counts) >= 2 and minhash.miss_chance(0.8) < 2e-5


def test_keeps_one_row_per_duplicate_group(spark):
    text_a, text_b, text_c = map(prose, range(3))
    docs = corpus(
        spark,
        [
            (2, text_a),
            (1, text_a),
            (1, text_a),
            (2, text_b),
            (5, text_c),
            (None, text_c),
            (7, None),
            (7, None),
            (8, ""),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, text_c),
        (1, text_a),
        (2, text_b),
        (7, None),
        (7, None),
        (8, ""),
    ]


def test_handles_empty_corpus(spark):
    assert find_near_duplicates(corpus(spark, [])).isEmpty()
