"""Test substring deduplication against a brute-force count of every sliding window in every text."""

from itertools import pairwise
from random import Random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    corpus,
    apply_random_edits,
    generate_random_texts,
    prose,
    rows_match,
)
from waymark.llm.prefix_free import Parsing
from waymark.llm.repeats import remove_repeats


def assert_matches_brute_force(spark, rows: list[tuple], depth: int, **options) -> None:
    actual = (
        remove_repeats(corpus(spark, rows), depth, **options)
        .select("doc_id", "spans", "kept", "data")
        .collect()
    )
    expected = brute_force.remove_repeated_spans([text for _, text in rows], depth)
    assert rows_match(
        actual,
        [(doc_id, *result, "mine") for (doc_id, _), result in zip(rows, expected)],
    )


@pytest.mark.parametrize("parsing", list(Parsing.coarse_to_fine(200)), ids=str)
def test_each_window_start_belongs_to_exactly_one_phrase(parsing):
    texts = [
        prose(1, 500).encode(),
        b"a" * 300,
        b"abc" * 200,
        bytes(range(200)),
        Random(1).randbytes(999),
    ]
    end_offsets = np.cumsum([len(text) for text in texts])
    _, first, last, trigger = parsing.phrases(b"".join(texts), end_offsets)
    covered = [
        position
        for start, end in zip(first, last)
        for position in range(start, end + 1)
    ]
    assert covered == [
        position
        for start, end in pairwise([0, *end_offsets])
        for position in range(start, end - 199)
    ]
    assert (trigger >= last).all() and (trigger - first < parsing.gap).all()


def test_handles_duplicates_shared_passages_runs_and_edge_cases(spark):
    rng = Random(1)
    passage = prose(1, 60)
    long_text = prose(2, 90_000)
    texts = [
        None,
        "",
        "x" * 200,
        "y" * 201,
        "ab" * 400,
        "é" * 99,
        "é" * 99,
        long_text,
        f"<{long_text[250_000:251_000]}>",
    ]
    texts += [
        apply_random_edits(prose(3, 300), rng, num_edits) for num_edits in range(12)
    ]
    texts += [
        f"{prose(seed, 9)} {passage[seed:]} {prose(-seed - 99, seed)}"
        for seed in range(10, 60)
    ]
    for length in (199, 200, 201):
        substring = rng.randbytes(101).hex()[:length]
        texts += [f"<{substring}>", f"({substring})", substring[:100], substring[100:]]
    rows = [
        *enumerate(texts),
        (None, prose(4)),
        (None, prose(5)),
        (2, prose(6)),
        *[(900, prose(7))] * 2,
    ]
    assert_matches_brute_force(spark, rows, 200, crowd=5)


@pytest.mark.parametrize("depth, crowd", [(1, 100), (24, 100_000), (41, 2)])
def test_repetitive_text_matches_brute_force_at_custom_depths(
    spark, splitting, depth, crowd
):
    texts = generate_random_texts(
        ["a", "b", "ab\0", "aaaaaaa", "é"], 150, 60, seed=depth
    )
    assert_matches_brute_force(spark, list(enumerate(texts)), depth, crowd=crowd)


def test_handles_empty_input(spark):
    assert remove_repeats(corpus(spark, [])).isEmpty()
