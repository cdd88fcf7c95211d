"""Column expressions for tokenizing and normalizing text."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Unicode letters, digits and combining marks.
_ALPHANUMERIC_CLASSES = r"\p{L}\p{N}\p{M}"

# Matches an already normalized run and its trailing separators. Matching runs is faster than trying a pattern at every
# character, and listing a-z first avoids the Unicode category lookup for most characters.
_ALPHANUMERIC_RUN_PATTERN = (
    f"((?: ?[a-z]+| ?[{_ALPHANUMERIC_CLASSES}]+)*+)[^{_ALPHANUMERIC_CLASSES}]*"
)


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into words, preserving order. Null yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Return the size of ``words``. Spark splits on a single literal character several times faster than on a regex."""
    space_delimited = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")),
        "\t\n\x0b\x0c\r",
        null_to_empty(text),
    )
    return F.size(F.array_remove(F.split(space_delimited, " "), "")).cast("bigint")


def normalize_text(text: Column | str) -> Column:
    """Lowercase text and join its alphanumeric runs, in any script, with single spaces. Null yields an empty string."""
    return F.trim(
        F.regexp_replace(F.lower(null_to_empty(text)), _ALPHANUMERIC_RUN_PATTERN, "$1 ")
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression referenced in an array function's lambda for every element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]
