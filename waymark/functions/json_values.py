"""Strict parsing of JSON objects stored in string columns."""

import re
import uuid
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    from_json,
    get,
    lit,
    ltrim,
    regexp_replace,
    schema_of_variant,
    substring_index,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Generated randomly on each run so that neither marker collides with stored data.
_END_MARK = uuid.uuid4().hex
_NUMBER_TAG = uuid.uuid4().hex
_JSON_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}


def parse_object(
    column: str,
    keys: Sequence[str] = (),
    verbatim: Sequence[str] = (),
    lists: Sequence[str] = (),
) -> Column:
    """Parse the given keys from a JSON column once, for reuse by ``is_object`` and ``get_object_field``.

    Values of ``keys`` and ``verbatim`` are read as strings, and values of ``lists`` as arrays of variants. Numbers
    under ``verbatim`` keys keep their exact digits instead of being normalised or rounded.

    Spark's parsers ignore trailing content after the first value. To detect it, the input is parsed as the first
    element of an array and is valid only if the end marker comes next. The fast parser limits both string length and
    total size, so input it rejects is retried with an unlimited streaming parser before being treated as invalid.
    """
    json_text = col(column)
    starts_with_brace = ltrim(json_text, lit(" \t\r\n")).startswith("{")
    if verbatim:
        key_pattern = "|".join(map(re.escape, verbatim))
        json_text = regexp_replace(
            json_text,
            rf'("(?:{key_pattern})"\s*+:\s*+)({_JSON_NUMBER})(?=\s*+[,}}])',
            '$1"$2"',
        )
    marked_json = concat(lit("["), json_text, lit(f',{{"{_END_MARK}":0}}]'))

    def build_schema(field_types: dict[str, str]) -> str:
        fields = (
            f"`{key.replace('`', '``')}`: {dtype}"
            for key, dtype in ({_END_MARK: "variant"} | field_types).items()
        )
        return f"array<struct<{', '.join(fields)}>>"

    def parse_streaming(field_types: dict[str, str]) -> Column:
        wrapped_json = concat(lit('{"parts":'), marked_json, lit("}"))
        return from_json(
            wrapped_json,
            f"parts {build_schema(field_types)}, broken string",
            _JSON_PARSE_OPTIONS,
        )

    requested_types = dict.fromkeys([*keys, *verbatim], "string") | dict.fromkeys(
        lists, "array<variant>"
    )
    fast_result = try_variant_get(
        try_parse_json(marked_json), "$", build_schema(requested_types)
    )
    return when(
        starts_with_brace,
        coalesce(
            fast_result,
            when(
                parse_streaming({}).broken.isNull(),
                parse_streaming(requested_types).parts,
            ),
        ),
    )


def may_contain(column: str, *words: str) -> Column:
    """Check whether any of ``words`` (ASCII letters only) could be a JSON key or value. Much cheaper than parsing."""
    json_text = col(column)
    has_escaped_letter = json_text.contains("\\u00") & json_text.rlike(r"\\u00[4-7]")
    return (
        reduce(or_, (json_text.contains(f'"{word}"') for word in words))
        | has_escaped_letter
    )


def is_object(parsed: Column | str) -> Column:
    """Check whether the input to ``parse_object`` was exactly one valid JSON object. Never returns null."""
    return get(parsed, 1)[_END_MARK].isNotNull()


def get_object_field(parsed: Column | str, key: str) -> Column:
    """Return a top-level value, or null for invalid JSON, a missing key, JSON null, or a non-array under a list key."""
    return when(is_object(parsed), get(parsed, 0)[key])


def get_nested_field(
    value: Column | str, dotted_path: str, data_type: str = "string"
) -> Column:
    """Return the value at a path such as ``employer.name`` in a variant, or null."""
    path = "$" + "".join(f"['{key}']" for key in dotted_path.split("."))
    return try_variant_get(value, path, data_type)


def protect_numbers(text: Column) -> Column:
    """Convert JSON numbers that parsing could rewrite, such as ``1.50`` or ``5e4``, to tagged strings."""
    skip_pattern = (
        r'(?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?:0|-?[1-9][0-9]{0,17}+)(?![0-9.eE]))*+'
    )
    return regexp_replace(
        text,
        rf"\G({skip_pattern})({_JSON_NUMBER})(?=\s*+[,}}\]])",
        f'$1"{_NUMBER_TAG}$2"',
    )


def restore_numbers(text: Column) -> Column:
    """Undo ``protect_numbers`` in a value that has been parsed and serialized again."""
    restored = regexp_replace(text, f'"{_NUMBER_TAG}([^"]*+)"|^{_NUMBER_TAG}', "$1")
    return when(text.contains(_NUMBER_TAG), restored).otherwise(text)


def json_type(value: Column | str) -> Column:
    """Return the JSON type name of a variant."""
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    type_names = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "ARRAY": "array",
        "OBJECT": "object",
        "VOID": "null",
    }
    type_map = create_map(*(lit(name) for pair in type_names.items() for name in pair))
    return coalesce(try_element_at(type_map, spark_type), lit("number"))
