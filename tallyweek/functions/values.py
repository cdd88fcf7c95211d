"""Column helpers and parsers for the site's integer and tag formats."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

# An optional sign and ASCII digits. The cast rejects overflow; -2^63 is excluded as its magnitude overflows a bigint.
_INTEGER_PATTERN = r"\A\s*+(?!-0*9223372036854775808)[+-]?\d++\s*+\z"

_TAG_PATTERN = "<([^<>]+)>"


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the text contains a match for the Java regular expression."""
    return F.regexp_like(text, F.lit(pattern))


def trim_whitespace(text: ColumnOrName) -> Column:
    """Remove leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(_ASCII_WHITESPACE))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a string such as ``007`` or `` +4 `` as a bigint; ``2.0``, ``1e3`` and non-numeric text return null."""
    return F.when(matches(text, _INTEGER_PATTERN), as_column(text)).try_cast("bigint")


def parse_tags(text: ColumnOrName) -> Column:
    """Split ``<one><two>`` into distinct tags, preserving case."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_TAG_PATTERN), 1))


def total(value: ColumnOrName) -> Column:
    """Sum the column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))
