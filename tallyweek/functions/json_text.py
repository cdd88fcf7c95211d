"""Type-preserving JSON Lines helpers for converted dump records and exported events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweek.functions.values import ColumnOrName, as_column, matches, parse_integer

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def to_typed_json(attributes: ColumnOrName) -> Column:
    """Serialize a string map as a JSON object, converting integer strings to JSON integers."""
    return F.to_json(
        F.transform_values(
            attributes,
            lambda _, text: F.coalesce(
                parse_integer(text).cast("variant"), text.cast("variant")
            ),
        )
    )


def parse_json_object(line: ColumnOrName, schema: str) -> Column:
    """Parse a line containing exactly one JSON object; the fields are null for any other line.

    ``from_json`` ignores trailing content after the first value. There is none if the line ends with its only
    closing brace. Otherwise, the line is a single value only if wrapping it in an array gives length 1 and
    appending another element gives length 2.
    """
    wrapped_length = F.json_array_length(F.concat(F.lit("["), line, F.lit("]")))
    appended_length = F.json_array_length(F.concat(F.lit("["), line, F.lit(",0]")))
    is_single_value = matches(line, r"\A[^}]*+\}\z") | (
        (wrapped_length == 1) & (appended_length == 2)
    )
    return F.when(is_single_value, F.from_json(line, schema, _STRICT_JSON_OPTIONS))


def json_string(value: ColumnOrName) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return F.when(
        F.schema_of_variant(value) == "STRING", as_column(value).cast("string")
    )


def json_integer(value: ColumnOrName) -> Column:
    """Return the variant's value if it is a 64-bit JSON integer, otherwise null."""
    return F.when(
        F.schema_of_variant(value) == "BIGINT", as_column(value).cast("bigint")
    )
