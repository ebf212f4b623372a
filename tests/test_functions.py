"""Unit tests for column functions. The malformed JSON inputs are synthetic."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    explode,
    lit,
    parse_json,
    repeat,
    when,
)

from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from waymark.functions.json_values import (
    is_object,
    json_type,
    may_contain,
    get_object_field,
    parse_object,
)
from waymark.functions.numbers import to_bigint, to_scaled_decimal
from waymark.functions.text import (
    tokenize_clauses,
    fill_template,
    plain_form,
    strip_markup,
    words,
)
from waymark.functions.times import (
    interval_to_hours,
    iso_to_utc,
    to_local_time,
    timestamp_literal,
)
from waymark.session import allow_duplicate_json_keys


def check(spark, expression, expected: dict, data_type: str = "string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in expected])
    assert dict(df.select("value", expression).collect()) == expected


def test_parse_object_accepts_only_single_json_object(spark):
    valid = ["{}", ' \n{"a": [1, {"b": null}]}\t']
    invalid = [
        None,
        "",
        "[]",
        "null",
        '"{}"',
        '{"a": 1',
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
    ]
    trailing_content = ["{} x", "{}{}", "{},{}", "{}]", "{},{}]", "{}}"]
    injected_sentinels = ['{},{"waymark: end of text":0}] junk', '{},{"":0}]} junk']
    expected = dict.fromkeys(valid, True) | dict.fromkeys(
        invalid + trailing_content + injected_sentinels, False
    )
    check(spark, is_object(parse_object("value")), expected)


def test_get_object_field_reads_top_level_case_sensitive_fields_as_strings(spark):
    allow_duplicate_json_keys(spark)
    expected = {
        '{"key": " a\\n"}': " a\n",
        '{"key": 7}': "7",
        '{"key": false}': "false",
        '{"key": null}': None,
        '{"key": "null"}': "null",
        '{"Key": "a"}': None,
        '{"outer": {"key": "a"}}': None,
        '{"k\\u0065y": "escaped"}': "escaped",
        '{"key": "first", "key": "last"}': "last",
        '{"key": "a", "cut": "of': None,
    }
    field = get_object_field(parse_object("value", ["key"]), "key")
    check(spark, field, expected)
    check(spark, when(may_contain("value", "key"), field), expected)


def test_parse_object_handles_json_exceeding_fast_parser_limits(spark):
    long_string = concat(
        lit('"'), repeat(lit("x"), col("id").cast("int") + 21_000_000), lit('"')
    )
    notes = explode(
        array(long_string, lit("9" * 5000), lit("[" * 5000 + "]" * 5000))
    ).alias("notes")
    suffixes = explode(
        lit([', "list": [1, {}]}', ', "list": [1, {}', ", 'list': []}", "} junk"])
    ).alias("ending")
    text = concat(lit('{"key": "a", "notes": '), "notes", "ending")
    df = (
        spark.range(1)
        .select(notes)
        .select("notes", suffixes)
        .select(text.alias("text"))
    )
    parsed_df = df.select(parse_object("text", ["key"], lists=["list"]).alias("parsed"))
    actual = collect_sorted_rows(
        parsed_df.select(
            is_object("parsed"),
            get_object_field("parsed", "key"),
            array_size(get_object_field("parsed", "list")),
        )
    )
    assert actual == [(False, None, None)] * 9 + [(True, "a", 2)] * 3


def test_verbatim_numbers_preserve_digits_beyond_double_precision(spark):
    expected = {
        '{"n": 4.99999999999999999999e-7}': "4.99999999999999999999e-7",
        '{"note": "\\"n\\": 1, ", "n" : -1.50 }': "-1.50",
        '{"n": 01}': None,
    }
    check(spark, get_object_field(parse_object("value", verbatim=["n"]), "n"), expected)


def test_json_types(spark):
    expected = {
        '"1"': "string",
        "1": "number",
        "1.5": "number",
        "1e400": "number",
        "true": "boolean",
    }
    check(
        spark,
        json_type(parse_json(col("value"))),
        expected | {"[1]": "array", "{}": "object", "null": "null"},
    )


def test_to_bigint_parses_only_valid_integers(spark):
    valid = {
        "7": 7,
        "-07": -7,
        "+7": 7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [None, "", "7.0", "1e2", " 7", "7\n", "٧", str(2**63)]
    check(spark, to_bigint(col("value")), valid | dict.fromkeys(invalid))


def test_scaled_decimals_are_exact_and_rounded_once(spark):
    valid = {
        "0.0000005": "0.01",
        "-0.0000005": "-0.01",
        "0.00000049999999999999999999999999999999999999999": "0.00",
        " 1.5E-2 ": "150.00",
        "+.5": "5000.00",
        "2.": "20000.00",
        "0e99": "0.00",
        "1e-999999999": "0.00",
        "999999999999.999999": "9999999999999999.99",
    }
    invalid = [None, "", ".", "0,52", "n/a", "1 unit", "\t1", "1d", "NaN"]
    overflow = ["1e12", "999999999999.9999995", "1e999999999999"]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid + overflow
    )
    check(spark, to_scaled_decimal(col("value"), 4), expected)


def test_tokenization_preserves_accents_plus_and_hash(spark):
    expected = {
        "C++/C#, Power-BI_2": ["c++", "c#", "power", "bi", "2"],
        "MÉXICO 日本🎉": ["méxico", "日本"],
    }
    check(spark, words("value"), expected)
    check(
        spark,
        plain_form("value"),
        {" Acme,  Inc. ": "acme inc", "--": None, "": None, None: None},
    )


def test_strip_markup_replaces_tags_and_entities_with_spaces(spark):
    expected = {
        "a<b\nx='&lt;'>c&#39;d": "a c d",
        "R&D; 1 < 2": "R  1 < 2",
        "a & b;": "a & b;",
    }
    check(spark, strip_markup("value"), expected)


def test_tokenize_clauses_emits_single_delimiter_between_clauses(spark):
    expected = {
        "<p>Use Node.js.</p>\n<li>(A&amp;B)": [
            "|",
            "use",
            "node",
            "js",
            "|",
            "a",
            "b",
            "|",
        ]
    }
    check(spark, tokenize_clauses("value"), expected | {"": ["|"], None: None})


def test_fill_template_returns_null_if_any_value_is_null(spark):
    expected = {7: "https://crm.example/7?{x}", None: None}
    check(spark, fill_template("https://crm.example/{value}?{{x}}"), expected, "bigint")


def test_to_local_time_handles_dst_fall_back(spark):
    expected = {
        datetime(2022, 10, 30, 6, 30): datetime(2022, 10, 30, 1, 30),
        datetime(2022, 10, 30, 7, 10): datetime(2022, 10, 30, 1, 10),
    }
    check(
        spark,
        to_local_time(col("value"), "America/Mexico_City"),
        expected,
        "timestamp_ntz",
    )


def test_elapsed_hours_ignore_session_time_zone_dst(spark):
    elapsed = interval_to_hours(
        col("value") - timestamp_literal(datetime(2022, 9, 25, 1))
    )
    check(
        spark,
        elapsed,
        {datetime(2022, 9, 25, 2, 30): 1.5, datetime(2022, 9, 25): -1.0},
        "timestamp_ntz",
    )


def test_iso_timestamps_are_converted_to_utc(spark):
    valid = {
        "2024-10-01T12:00:00": datetime(2024, 10, 1, 12),
        "2024-10-01T12:00Z": datetime(2024, 10, 1, 12),
        "2024-10-01T23:30:00.25-03:30": datetime(2024, 10, 2, 3, 0, 0, 250000),
        "2024-10-01T12:00:00+0545": datetime(2024, 10, 1, 6, 15),
        "20241001T120000Z": datetime(2024, 10, 1, 12),
        "20241001T1230-01": datetime(2024, 10, 1, 13, 30),
        "2024-10-01T12Z": datetime(2024, 10, 1, 12),
        "2024-10-01T12:00:59,9999999": datetime(2024, 10, 1, 12, 0, 59, 999999),
        "2024-09-29T02:30:00": datetime(2024, 9, 29, 2, 30),
    }
    invalid = [
        None,
        "",
        "today",
        "2024",
        "2024-02-30T00:00:00",
        "2024-10-01T25:00:00",
        "2024-10-01T12:00:00+25:00",
    ]
    invalid += [
        "2024-10-01",
        "2024-10-01T12:60",
        "2024-10-01T12:00:61",
        "2024-10-01T12:00Z and more",
    ]
    check(spark, iso_to_utc(col("value")), valid | dict.fromkeys(invalid))
