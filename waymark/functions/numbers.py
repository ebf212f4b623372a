"""Exact numeric parsing. Malformed or out-of-range input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract, trim, when

_INTEGER = r"^[+-]?[0-9]++\z"
_DECIMAL = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def to_bigint(text: Column) -> Column:
    """Parse an optionally signed string of digits as a 64-bit integer."""
    return regexp_extract(text, _INTEGER, 0).try_cast("bigint")


def to_scaled_decimal(
    text: Column, power_of_ten: int, precision: int = 18, scale: int = 2
) -> Column:
    """Trim spaces, parse a decimal and multiply it by ``10 ** power_of_ten``, rounding half away from zero."""
    number = trim(regexp_extract(text, _DECIMAL, 0))
    # Rescaling a value like 1e-999999999 would build a billion-digit power of ten.
    is_near_zero = F.abs(number.try_cast("double")) < 1e-40
    rounded = (
        when(is_near_zero, "0")
        .otherwise(number)
        .try_cast(f"decimal({precision},{scale + power_of_ten})")
    )
    return (rounded * 10**power_of_ten).cast(f"decimal({precision},{scale})")
