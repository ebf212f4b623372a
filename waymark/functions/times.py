"""Arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    datediff,
    lit,
    make_dt_interval,
    regexp_replace,
    to_date,
    trunc,
    when,
)

# ISO 8601 calendar dates in extended or basic format. Capture groups: year, month, day, hour, minute, second,
# fractional second, then the sign, hours and minutes of the UTC offset.
_ISO_DATE_TIME = (
    r"^ *(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d)(?::?(\d\d)(?::?([0-5]\d)(?:[.,](\d{1,6})\d*)?)?)?"
    r"(?:Z|([+-])([01]\d|2[0-3])(?::?([0-5]\d))?)? *\z|(?s:.+)"
)


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_local_time(utc: Column | str, time_zone: str) -> Column:
    """Convert UTC to local time in ``time_zone``. Clocks go back when DST ends, so convert before comparing."""
    return convert_timezone(lit("UTC"), lit(time_zone), utc)


def days(count: int) -> Column:
    """Return an interval of ``count`` 24-hour days."""
    return make_dt_interval(lit(count))


def interval_to_hours(interval: Column) -> Column:
    """Convert a timestamp difference to hours, with microsecond precision."""
    return interval.cast("decimal(18,6)").cast("double") / 3600


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from ``start`` to ``end``."""
    return datediff(to_date(end), to_date(start))


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(timestamp), "month")


def quarter_start(timestamp: Column | str) -> Column:
    """Return the first day of the quarter."""
    return trunc(to_date(timestamp), "quarter")


def iso_to_utc(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp to UTC. A missing offset means UTC; malformed or out-of-range input returns null."""
    # The pattern also matches any other text, with all groups empty. Zero-padding defaults the optional groups to 0.
    local_hour = regexp_replace(text, _ISO_DATE_TIME, r"$1-$2-$3 $4:00:00").try_cast(
        "timestamp_ntz"
    )
    minute, second, offset_hours, offset_minutes = (
        regexp_replace(text, _ISO_DATE_TIME, replacement).try_cast(dtype)
        for replacement, dtype in (
            ("0$5", "int"),
            (r"0$6.$7\0", "decimal(8,6)"),
            (r"$8\0$9", "int"),
            (r"$8\0$10", "int"),
        )
    )
    return when(
        minute < 60,
        local_hour
        + make_dt_interval(lit(0), -offset_hours, minute - offset_minutes, second),
    )
