"""Parse advertised pay from free text such as "$50k - $75k" or "€40/hour".

An *offer* is an amount or range with an adjacent currency and an optional pay period directly before or after it.
Other numbers and words in the text, such as "401k" or "4 day week", are therefore ignored.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    get,
    greatest,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    translate,
    try_element_at,
    upper,
    when,
)

from waymark.operators.selection import filter_without_pushdown
from waymark.operators.summaries import exact_median
from waymark.sources.scratch import materialize

UNREADABLE = "unreadable"
# ISO 4217 codes and the default code for each symbol. An explicit code takes precedence over a symbol.
CURRENCY_CODES = "ARS AUD BRL CAD CHF CLP CNY COP CZK DKK EUR GBP HKD INR JPY MXN NOK NZD PEN PLN SEK SGD USD".split()
CURRENCY_SYMBOLS = {
    "$": "USD",
    "us$": "USD",
    "a$": "AUD",
    "au$": "AUD",
    "c$": "CAD",
    "ca$": "CAD",
    "mx$": "MXN",
    "r$": "BRL",
    "€": "EUR",
    "euro": "EUR",
    "euros": "EUR",
    "£": "GBP",
    "₹": "INR",
}
# Pay period keywords, keyed by the number of periods in a full-time year.
PAY_PERIOD_WORDS = {
    1: "year yearly yr y annum annual annually pa año anual",
    12: "month monthly mo mth pm mes mensual",
    52: "week weekly wk semana",
    260: "day daily día",
    2080: "hour hourly hr h hora",
}
# Without an explicit period, smaller amounts are ambiguous: they could be monthly or hourly.
MIN_IMPLIED_YEARLY_PAY = 10_000
MAX_RANGE_RATIO = 10


def _regex_alternation(words: Iterable[str]) -> str:
    return "|".join(
        word.replace("$", r"\$") for word in sorted(words, key=len, reverse=True)
    )


_PERIODS_PER_YEAR = {
    word: count for count, words in PAY_PERIOD_WORDS.items() for word in words.split()
}
_CURRENCY_CODE_PATTERN = (
    rf"(?<!\p{{L}})(?:{_regex_alternation(CURRENCY_CODES).lower()})(?!\p{{L}})"
)
_CURRENCY_SYMBOL_PATTERN = (
    rf"(?:(?<!\p{{L}})|(?<=\dk))(?:{_regex_alternation(CURRENCY_SYMBOLS)})(?!\p{{L}})"
)
_CURRENCY_PATTERN = f"(?:{_CURRENCY_CODE_PATTERN}|{_CURRENCY_SYMBOL_PATTERN})"
# A separator followed by exactly three digits is a thousands separator; any other is a decimal separator.
_NUMBER_PATTERN = r"(?<![\d.,])(?:\d{1,3}(?:[,.' ]\d{3}(?!\d))++|\d++)(?:[.,]\d{1,2}+)?(?![.,]?\d)(?: ?k(?!\p{L}))?"
_PERIOD_WORD_PATTERN = (
    rf"(?<!\p{{L}})(?:{_regex_alternation(_PERIODS_PER_YEAR)})(?!\p{{L}})"
)
_PERIOD_PREFIX_PATTERN = r"(?:(?<![\p{L}-])(?:annual|yearly|monthly|weekly|daily|hourly)(?: (?:pay|rate|salary))?(?::| of)? )?"
# Also match unknown periods, such as "per quarter" or "fortnightly", so that the offer is treated as unparseable.
_PERIOD_PATTERN = rf"(?: ?/ ?| per )\p{{L}}++| \(?(?:an? |al |por )?{_PERIOD_WORD_PATTERN}| [\p{{L}}-]+ly\b"
_PERIOD_SUFFIX_PATTERN = f"(?:(?: gross| net)?(?:{_PERIOD_PATTERN}))?"
_AMOUNT_PATTERN = rf"(?:{_CURRENCY_PATTERN} ?){{0,2}}{_NUMBER_PATTERN}\+?(?: ?{_CURRENCY_PATTERN}(?! ?\d)){{0,2}}{_PERIOD_SUFFIX_PATTERN}"
_OFFER_PATTERN = rf"{_PERIOD_PREFIX_PATTERN}{_AMOUNT_PATTERN}(?: ?(?:[-–—]|to|and) ?{_AMOUNT_PATTERN})?(?: \(?{_CURRENCY_CODE_PATTERN}(?! ?\d))?"


def with_yearly_pay(vacancies: DataFrame) -> DataFrame:
    """Add ``currency`` and ``yearly_pay``, the annualised midpoint of the offer in ``salary``.

    Both are null unless the text has exactly one offer, with one currency, one known period and a valid range.
    """
    text = regexp_replace(lower("salary"), r"[\h\s]+", " ")
    offers = array_distinct(
        F.filter(
            _extract_all_matches(text, _OFFER_PATTERN),
            lambda offer: offer.rlike(_CURRENCY_PATTERN),
        )
    )
    offer = col("_offer")
    explicit_codes = transform(
        _extract_all_matches(offer, _CURRENCY_CODE_PATTERN), upper
    )
    symbol_codes = transform(
        _extract_all_matches(offer, _CURRENCY_SYMBOL_PATTERN),
        lambda symbol: _literal_map(CURRENCY_SYMBOLS)[symbol],
    )
    period_words = _extract_all_matches(
        offer, rf"(?<=/|/ | per )\p{{L}}++|[\p{{L}}-]+ly\b|{_PERIOD_WORD_PATTERN}"
    )
    parsed = (
        vacancies.withColumn("_offers", offers)
        .withColumn("_offer", _single_element_or_null(col("_offers")))
        .withColumns(
            {
                "_amounts": transform(
                    _extract_all_matches(offer, _NUMBER_PATTERN), _parse_amount
                ),
                "_currencies": array_distinct(
                    when(size(explicit_codes) > 0, explicit_codes).otherwise(
                        symbol_codes
                    )
                ),
                "_periods": array_distinct(
                    transform(
                        period_words, lambda word: _literal_map(_PERIODS_PER_YEAR)[word]
                    )
                ),
            }
        )
    )

    low = get("_amounts", 0)
    high = try_element_at("_amounts", lit(-1))
    # In "50-75k", the k suffix applies to both bounds.
    low = low.value * when(
        low.value <= high.value, greatest(low.unit, high.unit)
    ).otherwise(low.unit)
    high = high.value * high.unit
    implied_periods = when((size("_periods") == 0) & (low >= MIN_IMPLIED_YEARLY_PAY), 1)
    pay = when((low > 0) & high.between(low, MAX_RANGE_RATIO * low), (low + high) / 2)
    pay = pay * coalesce(_single_element_or_null(col("_periods")), implied_periods)
    currency = _single_element_or_null(col("_currencies"))
    output_cols = {
        "currency": when(pay.isNotNull(), currency),
        "yearly_pay": when(currency.isNotNull(), pay),
    }
    return parsed.withColumns(output_cols).select(*vacancies.columns, *output_cols)


def summarise_pay_by_role(vacancies: DataFrame) -> DataFrame:
    """Count vacancies with advertised pay by role and currency, with the mean and median yearly pay.

    Salaries that contain a digit but cannot be parsed are counted under the currency ``unreadable``, with null statistics.
    """
    group_cols = ["role", "currency"]
    offers = with_yearly_pay(
        filter_without_pushdown(vacancies, col("salary").rlike("[0-9]"))
    )
    salaries = materialize(
        offers.select(*group_cols, "yearly_pay").fillna(UNREADABLE, "currency")
    )
    totals = salaries.groupBy(*group_cols).agg(
        F.count("*").alias("vacancies"), avg("yearly_pay").alias("mean_pay")
    )
    return totals.join(
        exact_median(salaries, group_cols, "yearly_pay", "median_pay"),
        group_cols,
        "left",
    )


def _parse_amount(number: Column) -> Column:
    digits = regexp_replace(number, r"[,.' ](?=\d{3})| ?k", "")
    multiplier = when(number.endswith("k"), 1000).otherwise(1)
    return struct(
        translate(digits, ",", ".").try_cast("double").alias("value"),
        multiplier.alias("unit"),
    )


def _extract_all_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _single_element_or_null(values: Column) -> Column:
    return when(size(values) == 1, get(values, 0))


def _literal_map(mapping: Mapping) -> Column:
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
