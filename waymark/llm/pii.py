"""PII detection and redaction by anchor expansion.

A single Aho-Corasick pass finds the anchors where PII can occur: at-signs, URL schemes, digits and keywords that
precede an identifier. From each anchor, a parser for that kind of PII expands to the boundaries of the match and
validates it. Runtime is linear in the text length, and there is no shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from string import ascii_letters, digits
from typing import NamedTuple

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, make_valid_utf8

from waymark.llm.corpus import text_or_empty, with_struct_fields
from waymark.llm.tasks import map_texts

BASE_PII_KINDS = ("email", "ip", "card", "phone")
# Adds card (pan) and phone (tel) numbers inside longer digit runs, URL credentials, account numbers and secrets.
PII_KINDS = (*BASE_PII_KINDS, "pan", "tel", "login", "account", "secret")
REDACTION_TAGS = {kind: f"[{kind.upper()}]" for kind in PII_KINDS} | {
    "pan": "[CARD]",
    "tel": "[PHONE]",
}
# Keywords that precede an identifier.
ACCOUNT_KEYWORDS = (
    "account",
    "acct",
    "compte",
    "cuenta",
    "iban",
    "konto",
    "passport",
    "ssn",
)
SECRET_KEYWORDS = (
    "_key",
    "-key",
    "api key",
    "apikey",
    "bearer",
    "passwd",
    "password",
    "secret",
    "token",
)

_MAILBOX_CHARACTERS = frozenset(ascii_letters + digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_WHOLE_CARD = re.compile(
    r"(?<![0-9])(?:[0-9]{16,19}|(?<!-)[0-9]{4}(?:-[0-9]{4}){3}(?!-))(?![0-9])"
)
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PHONE_PREFIX = re.compile(r"\+[0-9](?:[ ().-]{0,3}[0-9]){9,14}?(?=\.? )")
_LOGIN = re.compile(r"[^\s/?#@]++(?=@)")
_ACCOUNT = re.compile(
    r"(?i: ?(?:number|nummer|no\.?|nr\.?|id))?[ :#=]{1,4}+"
    r"(?P<value>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?|[0-9](?:[ -]?[0-9]){7,19})\b"
)
_SECRET = re.compile(
    r"""(?:(?P<assigned>["']? ?[:=] ?["']?)| )(?P<value>[^\s"',;]{7,}[^\s"',;.])"""
)


class Span(NamedTuple):
    """A match for one of the ``PII_KINDS``. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add each text's PII ``spans``, sorted by kind and then start, and its ``redacted`` text.

    Spans of the same kind do not overlap: the leftmost candidate is consumed in full and discarded if invalid. Each
    run of overlapping spans is replaced with a single tag such as ``[EMAIL]``. Null and empty texts have no spans and
    are left unchanged. Duplicate rows are preserved.
    """
    return with_struct_fields(docs, _build_scan_column(docs)).withColumn(
        "redacted", coalesce("redacted", "text")
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Return the same rows and columns, with ``text`` redacted as in ``find_personal_data``."""
    return docs.withColumn(
        "text", coalesce(_build_scan_column(docs)["redacted"], "text")
    )


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in one text, sorted by kind and then start."""
    spans = []
    resume_offsets = defaultdict(int)
    for anchor_last, (anchor_length, parsers) in _build_automaton().iter(text):
        for parser in parsers:
            if anchor_last - anchor_length + 1 >= resume_offsets[parser]:
                for span in parser(text, anchor_last, resume_offsets[parser]):
                    resume_offsets[parser] = max(resume_offsets[parser], span.end)
                    if span.kind:
                        spans.append(span)
    return sorted(spans, key=lambda span: (PII_KINDS.index(span.kind), span.start))


def redact(text: str, spans: Sequence[Span]) -> str:
    """Replace each run of overlapping spans with the redaction tag of its first span."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= cursor:
            parts += [text[cursor:start], REDACTION_TAGS[kind]]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _build_scan_column(docs: DataFrame) -> Column:
    result_schema = (
        "spans array<struct<kind: string, start: int, end: int>>, redacted string"
    )
    return map_texts(
        docs.sparkSession, _scan_text, result_schema, make_valid_utf8(text_or_empty())
    )


def _scan_text(text: str) -> tuple[list[Span], str | None]:
    spans = find_spans(text)
    return spans, redact(text, spans) if spans else None


@cache
def _build_automaton() -> ahocorasick.Automaton:
    """Build the Aho-Corasick automaton that maps each anchor to its length and parsers.

    A parser takes the text, the index of the anchor's last character (``at``), and the end offset of the input it has
    already consumed (``floor``). It yields the spans it consumes, with an empty kind for those that fail validation.
    """
    parsers = {"@": [_parse_email], "+": [_parse_phone], "://": [_parse_login]}
    parsers |= {digit: [_parse_ip, _parse_card] for digit in digits}
    for keywords, parser in (
        (ACCOUNT_KEYWORDS, _parse_account),
        (SECRET_KEYWORDS, _parse_secret),
    ):
        parsers |= {
            variant: [parser]
            for keyword in keywords
            for variant in (keyword, keyword.title(), keyword.upper())
        }
    automaton = ahocorasick.Automaton()
    for anchor, anchor_parsers in parsers.items():
        automaton.add_word(anchor, (len(anchor), anchor_parsers))
    automaton.make_automaton()
    return automaton


def _parse_email(text: str, at: int, floor: int) -> Iterator[Span]:
    start = at
    while start > floor and text[start - 1] in _MAILBOX_CHARACTERS:
        start -= 1
    if start < at and (domain := _DOMAIN.match(text, at + 1)):
        yield Span("email", start, domain.end())


def _parse_ip(text: str, at: int, _floor: int) -> Iterator[Span]:
    if (at == 0 or text[at - 1] not in digits) and (match := _IP.match(text, at)):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        yield Span(
            "ip" if all((len(octet), octet) <= (3, "255") for octet in octets) else "",
            *match.span(),
        )


def _parse_card(text: str, at: int, _floor: int) -> Iterator[Span]:
    if digit_run := _DIGIT_RUN.match(text, at):
        if _is_card(digit_run[0]):
            yield Span("card", *digit_run.span())
        else:
            embedded_matches = _WHOLE_CARD.finditer(text, *digit_run.span())
            yield from (
                Span("pan", *match.span())
                for match in embedded_matches
                if _is_card(match[0])
            )
            yield Span("", *digit_run.span())


def _parse_phone(text: str, at: int, _floor: int) -> Iterator[Span]:
    if match := _PHONE.match(text, at):
        num_digits = sum(map(str.isdigit, match[0]))
        if num_digits > 15 and (prefix_match := _PHONE_PREFIX.match(text, at)):
            yield Span("tel", *prefix_match.span())
        yield Span("phone" if 8 <= num_digits <= 15 else "", *match.span())


def _parse_login(text: str, at: int, _floor: int) -> Iterator[Span]:
    if match := _LOGIN.match(text, at + 1):
        yield Span("login", *match.span())


def _parse_account(text: str, at: int, _floor: int) -> Iterator[Span]:
    if match := _ACCOUNT.match(text, at + 1):
        value = match["value"].replace(" ", "")
        is_valid = (
            value[0].isdigit()
            or int("".join(str(int(char, 36)) for char in value[4:] + value[:4])) % 97
            == 1
        )
        yield Span("account" if is_valid else "", *match.span("value"))


def _parse_secret(text: str, at: int, _floor: int) -> Iterator[Span]:
    if match := _SECRET.match(text, at + 1):
        value = match["value"]
        # A value without digits after "password:" is probably prose. Without ":" or "=", only long keys are accepted.
        is_valid = any(map(str.isdigit, value)) and (
            bool(match["assigned"]) or len(value) >= 20
        )
        yield Span("secret" if is_valid else "", *match.span("value"))


def _is_card(candidate: str) -> bool:
    """Return whether the candidate has 16 to 19 digits and passes the Luhn check."""
    number = candidate.replace(" ", "").replace("-", "")
    if not 16 <= len(number) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0
