"""Timestamp parsing, week indexes and UTC dates. Results are independent of the session and system time zones."""

from calendar import isleap
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweek.functions.values import ColumnOrName, matches
from tallyweek.site import FIRST_WEEK_START

SECOND = timedelta(seconds=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# The two timestamp formats used by dumps and reputation events.
_COMMON_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d[T ](?!24)\d\d:\d\d:\d\d(?:\.\d+)?Z?\z"


def _build_year_pattern(predicate: Callable[[int], bool]) -> str:
    """Build a regex for four-digit years that satisfy ``predicate``, using the calendar's 400-year cycle."""

    def build_alternation(numbers: Iterable[int]) -> str:
        return f"(?:{'|'.join(f'{number:02}' for number in numbers)})"

    return "|".join(
        build_alternation(range(century % 4, 100, 4))
        + build_alternation(
            year for year in range(100) if predicate(100 * century + year)
        )
        for century in range(20, 24)
    )


_LONG_YEAR_PATTERN = _build_year_pattern(
    lambda year: date(year, 12, 28).isocalendar().week == 53
)
_NONEXISTENT_DATE_PATTERN = rf"\d{{4}}-?(?:W53(?<!\A(?:{_LONG_YEAR_PATTERN})-?W53)|366(?<!\A(?:{_build_year_pattern(isleap)})-?366))"

# Any ISO 8601 calendar, week or ordinal date, in extended or basic format, with an optional time and zone. The last
# time field may have a fraction, and 24:00 is the end of the day. Only fields that Spark's cast supports are captured.
_ISO_TIMESTAMP_PATTERN = (
    rf"\A(?!{_NONEXISTENT_DATE_PATTERN})"
    r"(?<year>\d{4})(?<dash>-?)(?:(?<month>\d\d)\k<dash>(?<day>\d\d)"
    r"|W(?!00)(?:[0-4]\d|5[0-3])\k<dash>[1-7]|(?!000)(?:[0-2]\d\d|3[0-5]\d|36[0-6]))"
    r"(?:[T ](?:24(?::?00){0,2}(?:[.,]0+)?|"
    r"(?<hour>\d\d)(?:[.,]\d+|:?(?<minute>\d\d)(?:[.,]\d+|:?(?<second>\d\d)(?:[.,](?<fraction>\d+))?)?)?)"
    r"(?<zone>Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)
_TIMESTAMP_REPLACEMENT = (
    "${year}-${month}-${day}T${hour}:${minute}:${second}.${fraction}0${zone}"
)

# Components of an ISO 8601 string: day of year, fractional hours or minutes, and end of day.
_DAY_OF_YEAR_PATTERN = r"\A\d{4}-?(\d{3})(?!\d)"
_HOUR_OR_MINUTE_FRACTION_PATTERN = r"[T ]\d\d(?::?\d\d)?[.,](\d{1,9})"
_HOUR_FRACTION_PATTERN = r"[T ]\d\d[.,]"
_END_OF_DAY_PATTERN = "[T ]24"


def parse_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string as a timestamp, defaulting to UTC. Return null for invalid input.

    Supports calendar dates (``2010-03-04``), week dates (``2010-W09-4``) and ordinal dates (``2010-063``).
    Partial dates, nonexistent dates and leap seconds are invalid.

    A plain Spark cast would accept fragments such as ``2010`` or ``10:15`` and would default to the session
    time zone, so the string is validated and normalized first.
    """
    common_timestamp = F.concat(F.substring_index(text, "Z", 1), F.lit("Z")).try_cast(
        "timestamp_ltz"
    )
    uncommon_timestamp = (
        _parse_uncommon_timestamp_cached(text)
        if isinstance(text, str)
        else _parse_uncommon_timestamp(text)
    )
    return F.when(matches(text, _COMMON_TIMESTAMP_PATTERN), common_timestamp).when(
        matches(text, _ISO_TIMESTAMP_PATTERN), uncommon_timestamp
    )


@cache
def _parse_uncommon_timestamp_cached(column: str) -> Column:
    """Cache the expression by column name: building it takes hundreds of JVM calls, and jobs reuse a few columns."""
    return _parse_uncommon_timestamp(column)


def _parse_uncommon_timestamp(text: ColumnOrName) -> Column:
    """Cast the fields Spark supports, using January 1 for week and ordinal dates, then add the rest as an offset."""
    normalized = F.replace(
        F.regexp_replace(text, _ISO_TIMESTAMP_PATTERN, _TIMESTAMP_REPLACEMENT),
        F.lit("--"),
        F.lit("-01-01"),
    )
    zero_filled = F.regexp_replace(normalized, "(?<=[T:])(?=[:.])", "00")
    base_timestamp = F.regexp_replace(zero_filled, r"\.\d+\z", "$0Z").try_cast(
        "timestamp_ltz"
    )

    offset_days = _days_since_year_start(text) + matches(
        text, _END_OF_DAY_PATTERN
    ).cast("int")
    fraction_billionths = F.rpad(
        F.regexp_extract(text, _HOUR_OR_MINUTE_FRACTION_PATTERN, 1), 9, "0"
    ).cast("bigint")
    offset_nanos = fraction_billionths * F.when(
        matches(text, _HOUR_FRACTION_PATTERN), 3600
    ).otherwise(60)
    return F.timestamp_micros(
        F.unix_micros(base_timestamp)
        + offset_days * to_microseconds(DAY)
        + F.floor(offset_nanos / 1000)
    )


def _days_since_year_start(text: ColumnOrName) -> Column:
    """Return the day offset from January 1 for week and ordinal dates, or 0 for calendar dates.

    ISO week 1 contains the year's first Thursday (weekday 4).
    """
    basic_format = F.replace(text, F.lit("-"))
    week, weekday = (
        F.substring(basic_format, start, length).cast("int")
        for start, length in ((6, 2), (8, 1))
    )
    first_thursday = F.pmod(
        3 - F.weekday(F.substring(text, 1, 4).cast("date")), F.lit(7)
    )
    day_of_year = F.coalesce(
        F.regexp_extract(text, _DAY_OF_YEAR_PATTERN, 1).try_cast("int"), F.lit(1)
    )
    return F.when(
        F.contains(text, F.lit("W")), first_thursday + 7 * week + weekday - 11
    ).otherwise(day_of_year - 1)


def week_index(
    timestamp: ColumnOrName, first_week_start: date = FIRST_WEEK_START
) -> Column:
    """Return the zero-based week index of ``timestamp``, which is negative before ``first_week_start``."""
    start_seconds = (first_week_start - date(1970, 1, 1)) // SECOND
    return F.floor((F.unix_seconds(timestamp) - start_seconds) / (WEEK // SECOND))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date. A plain cast would use the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / (DAY // SECOND)))


def to_microseconds(period: timedelta) -> int:
    return period // timedelta(microseconds=1)


def microseconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def periods_between(
    start: ColumnOrName, end: ColumnOrName, period: timedelta
) -> Column:
    """Count whole periods from ``start`` to ``end``, rounding toward negative infinity."""
    elapsed_micros = microseconds_between(start, end)
    period_micros = F.lit(to_microseconds(period))
    return F.call_function(
        "div", elapsed_micros - F.pmod(elapsed_micros, period_micros), period_micros
    )
