"""Tests for quality filtering rules on synthetic texts."""

import pytest

from tests.builders import read_rows
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import corpus, generate_random_texts, prose, rows_match
from waymark.llm.quality import (
    QUALITY_METRICS,
    Rule,
    drop_low_quality,
    evaluate_quality,
)
from waymark.llm.queries import quality_verdicts

CLEAN_TEXT = prose(1, 100)
LINES = [prose(seed, 12) for seed in range(10)]


def test_metrics_match_brute_force(spark):
    texts = generate_random_texts(
        [
            "a ",
            "b ",
            "A ",
            "a",
            "\n",
            "\r\n",
            "\t",
            "\x0b",
            "\xa0",
            "\x85",
            "🎉",
            "#",
            "<|>",
        ],
        500,
        40,
    )
    texts += [
        None,
        "",
        " \n ",
        "a a a a",
        "ab c d a bc d",
        "x " * 200_000,
        prose(2, 100_000),
    ] * 2
    metrics_df = evaluate_quality(
        corpus(spark, [(None, text) for text in texts])
    ).select("text", *QUALITY_METRICS[:5], "base_failed")
    assert rows_match(
        metrics_df.collect(),
        [(text, *brute_force.quality_measures(text)) for text in texts],
    )


def test_each_rule_flags_only_its_own_violation(spark):
    words = CLEAN_TEXT.split()
    expected = {
        CLEAN_TEXT: [],
        " ".join(words[:50]): [],
        " ".join(words[:49]): ["too_short"],
        None: ["too_short"],
        " ".join(words[:75] + words[:25]): [],
        " ".join(words[:74] + words[:25]): ["repeated_phrases"],
        " ".join(word * 4 if len(word) > 3 else word for word in words): [
            "word_length"
        ],
        CLEAN_TEXT + "#" * 10: [],
        CLEAN_TEXT + "#" * 11: ["symbols"],
        " ".join(word for word in words if len(word) > 3): ["few_stop_words"],
        " ".join(word.upper() if len(word) > 3 else word for word in words): [
            "shouting"
        ],
        " ".join([*words, *map(str, range(100, 150))]): ["few_letters"],
        "\n".join([CLEAN_TEXT, *["Again."] * 6]): ["repeated_lines"],
        "\n".join(f"- {line}" for line in LINES): ["bullets"],
        "\n".join(f"{line}..." for line in LINES): ["ellipses"],
    }
    evaluated_rows = evaluate_quality(corpus(spark, enumerate(expected))).collect()
    assert {row.text: row.failed_rules for row in evaluated_rows} == expected
    assert all(row.kept == (not row.failed_rules) for row in evaluated_rows)


def test_custom_rules_override_defaults(spark):
    docs = corpus(
        spark,
        [
            (1, CLEAN_TEXT),
            (2, CLEAN_TEXT.upper()),
            (2, CLEAN_TEXT.upper()),
            (3, f"{CLEAN_TEXT} more"),
            (4, "short"),
        ],
    )
    filtered_df = drop_low_quality(docs, [Rule("too_long", "n_words", high=100)])
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [(1,), (2,), (2,)]
    assert drop_low_quality(corpus(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="n_wrods"):
        Rule("typo", "n_wrods")


def test_verdicts_match_labels(spark, sample_dir):
    verdicts = {
        row.doc_id: row for row in quality_verdicts(spark, sample_dir).collect()
    }
    labels = [
        label
        for label in read_rows(sample_dir, "labels")
        if verdicts[label["doc_id"]].n_words >= 50
    ]
    assert sum(
        verdicts[label["doc_id"]].kept == label["quality"] for label in labels
    ) >= 0.98 * len(labels)
