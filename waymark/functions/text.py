"""Tokenization and normalization of free text."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    substring_index,
)

CLAUSE_END = "|"

# Treat + and # as word characters so that C, C++ and C# remain distinct tokens.
_WORD = r"[\p{javaLetterOrDigit}+#]+"
_TAG = r"<[^>]*+>"
_ENTITY = r"&[A-Za-z0-9#]++;"
_PUNCTUATION = r"[,;:()!?|\n]|\.(?!\p{javaLetterOrDigit})"


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words, preserving order and accents."""
    return regexp_extract_all(lower(text), lit(_WORD), 0)


def plain_form(text: Column | str) -> Column:
    """Normalize text to lowercase words joined by single spaces, or null if it has no words."""
    return nullif(array_join(words(text), " "), lit(""))


def strip_markup(html: Column | str) -> Column:
    """Replace every HTML tag and entity with a space."""
    return _replace_markup(html, tags_by=" ")


def tokenize_clauses(html: Column | str) -> Column:
    """Tokenize HTML into words, with one ``CLAUSE_END`` at each end and at every tag or punctuation boundary."""
    padded = concat(
        lit(CLAUSE_END), _replace_markup(html, tags_by=CLAUSE_END), lit(CLAUSE_END)
    )
    delimited = regexp_replace(padded, rf"(?:(?:{_PUNCTUATION})\s*+)++", CLAUSE_END)
    return regexp_extract_all(lower(delimited), lit(f"{_WORD}|[{CLAUSE_END}]"), 0)


def fill_template(template: str) -> Column:
    """Replace each ``{column}`` placeholder with the row's value. Return null if any value is null."""
    parts = []
    for literal, column, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if column:
            parts.append(col(column).cast("string"))
    return concat(*parts)


def _replace_markup(html: Column | str, tags_by: str) -> Column:
    # No tag can start after the last ">". Searching there would rescan the tail from every unmatched "<".
    tail = substring_index(html, ">", -1)
    head = left(html, length(html) - length(tail))
    return regexp_replace(
        concat(regexp_replace(head, _TAG, tags_by), tail), _ENTITY, " "
    )
