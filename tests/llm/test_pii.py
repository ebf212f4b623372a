"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import pytest

from tests.llm import brute_force
from tests.llm.corpora import corpus, generate_random_texts, prose, rows_match
from waymark.llm.pii import (
    BASE_PII_KINDS,
    find_personal_data,
    find_spans,
    redact,
    redact_personal_data,
)

CARD_NUMBER = "4111111111111111"


def test_base_spans_equal_leftmost_regex_matches():
    fragments = [
        *"aé@.-+ (10٣",
        "@b.c",
        "255",
        "256",
        ".1.2",
        "+49",
        CARD_NUMBER,
        "4111 ",
        "token=",
    ]
    for text in generate_random_texts(fragments, 30_000, 14):
        assert [
            span for span in find_spans(text) if span.kind in BASE_PII_KINDS
        ] == brute_force.find_base_pii_spans(text), text


@pytest.mark.parametrize(
    "text, redacted",
    [
        ("🎉 Write to jo.doe+x@mail.example.com.", "🎉 Write to [EMAIL]."),
        ("from 10.0.0.255, not 10.0.0.256", "from [IP], not 10.0.0.256"),
        ("4111-1111-1111-1111 or 4111111111111112", "[CARD] or 4111111111111112"),
        ("+1 (555) 555-0100 or +1 555", "[PHONE] or +1 555"),
        (f"+1 (555) 555-0100 {CARD_NUMBER} 10.0.0.1", "[PHONE] [CARD] [IP]"),
        (
            "ftp://jo:hunter2@10.0.0.1/x https://example.com/",
            "ftp://[LOGIN]/x https://example.com/",
        ),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32, IBAN GB83WEST12345698765432",
            "IBAN: [ACCOUNT], IBAN GB83WEST12345698765432",
        ),
        (
            "Account no. 12345678, an account of 1999",
            "Account no. [ACCOUNT], an account of 1999",
        ),
        (
            'API_KEY = "0123abcd4567" is a token of thanks',
            'API_KEY = "[SECRET]" is a token of thanks',
        ),
    ],
)
def test_redaction(text, redacted):
    assert redact(text, find_spans(text)) == redacted


@pytest.mark.parametrize(
    "unit", ["9", "1 ", "9.", "a", "@", "a@", "+1", "://a", "token="]
)
def test_adversarial_input_is_scanned_in_linear_time(unit):
    assert find_spans(unit * 100_000 + " jo@example.com")[0].kind == "email"


def test_handles_edge_case_rows_and_long_text(spark):
    long_text = prose(1, 400_000)
    docs = corpus(
        spark,
        [
            (1, None),
            (2, ""),
            (None, "a@b.c"),
            (None, "a@b.c"),
            (3, f"{long_text} {CARD_NUMBER}"),
        ],
    )
    actual = find_personal_data(docs).select("doc_id", "spans", "redacted").collect()
    email_row = (None, [("email", 0, 5)], "[EMAIL]")
    expected = [
        (1, [], None),
        (2, [], ""),
        email_row,
        email_row,
        (3, [("card", len(long_text) + 1, len(long_text) + 17)], f"{long_text} [CARD]"),
    ]
    assert rows_match(actual, expected)
    redacted_df = redact_personal_data(docs)
    assert redacted_df.columns == docs.columns
    assert rows_match(
        redacted_df.select("doc_id", "text").collect(),
        [(doc_id, text) for doc_id, _, text in expected],
    )
    assert find_personal_data(corpus(spark, [])).isEmpty()
