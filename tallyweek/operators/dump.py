"""Parse and validate records from the lines of an XML dump.

``lines`` has line_id, dump_table and line_text. A line is a record if it parses on its own as one well-formed
element, so a malformed line never affects adjacent lines and a dump can be partitioned at any line boundary.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweek.functions.json_text import json_integer, json_string, to_typed_json
from tallyweek.functions.markup import record_attributes, parse_xml_attributes
from tallyweek.functions.values import parse_integer, trim_whitespace
from tallyweek.operators.frames import with_optimizer_barrier, union_by_name
from tallyweek.operators.layouts import LAYOUTS, Field, cast_field
from tallyweek.operators.screen import with_bloom_filter_flag
from tallyweek.operators.skew import skew_join
from tallyweek.runtime.scratch import materialize, materialize_counted


def with_record(lines: DataFrame, table: str) -> DataFrame:
    """Add a ``record`` column with the attributes in the table's layout, or null if the line is not a record."""
    return lines.withColumn(
        "record",
        parse_xml_attributes(
            "line_text", [field.attribute for field in LAYOUTS[table]]
        ),
    )


def typed_records(parsed: DataFrame, table: str) -> DataFrame:
    """Return line_id and the layout's typed columns for each record parsed by ``with_record``."""
    columns = [
        cast_field(field, F.col(f"record.{field.attribute}"))
        for field in LAYOUTS[table]
    ]
    return parsed.filter("record IS NOT NULL").select("line_id", *columns)


def latest_records(lines: DataFrame, table: str) -> DataFrame:
    """Return the last typed record for each integer Id, since dumps re-emit records that changed."""
    records = typed_records(with_record(lines, table), table)
    return deduplicate_by_id(records, LAYOUTS[table][0].column)


def deduplicate_by_id(records: DataFrame, id_column: str) -> DataFrame:
    """Keep the row with the highest line_id per non-null id. Partial aggregation drops duplicates before the shuffle."""
    value_columns = [
        name for name in records.columns if name not in (id_column, "line_id")
    ]
    by_id = records.filter(f"{id_column} IS NOT NULL").groupBy(id_column)
    return by_id.agg(
        F.max_by(F.struct(*value_columns), "line_id").alias("last")
    ).select(id_column, "last.*")


def json_records(lines: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Return (line_id, record_id, json) per record, omitting attributes in ``exclude`` and inferring types per value."""
    return _with_attributes(lines, exclude).select(
        "line_id",
        parse_integer("attributes.Id").alias("record_id"),
        to_typed_json("attributes").alias("json"),
    )


def explode_json_attributes(records: DataFrame) -> DataFrame:
    """Explode (dump_table, json) into one row per attribute, with its value in int_value or text_value."""
    parsed = records.select(
        "dump_table", F.from_json("json", "map<string, variant>").alias("attributes")
    )
    with_id = with_optimizer_barrier(parsed, "attributes").withColumn(
        "record_id", json_integer("attributes.Id")
    )
    entries = with_id.selectExpr(
        "dump_table", "record_id", "explode(attributes) AS (attribute, value)"
    )
    return entries.withColumns(
        {"int_value": json_integer("value"), "text_value": json_string("value")}
    ).drop("value")


def profile_attributes(lines: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Compute presence counts, integer count, inferred type and maximum length per dump table and attribute.

    A null sentinel entry is appended to every record, so the same pass also counts records.
    """
    entries = _with_attributes(lines, exclude).selectExpr(
        "dump_table",
        "inline(array_append(map_entries(attributes), NULL)) AS (attribute, value)",
    )
    stats = entries.groupBy("dump_table", "attribute").agg(
        F.count("*").alias("present_count"),
        F.count(parse_integer("value")).alias("integer_count"),
        F.max(F.length("value")).cast("bigint").alias("max_length"),
    )
    with_totals = stats.withColumn(
        "record_count", F.max("present_count").over(Window.partitionBy("dump_table"))
    )
    return with_totals.filter("attribute IS NOT NULL").selectExpr(
        "dump_table",
        "attribute",
        "present_count",
        "record_count - present_count AS absent_count",
        "integer_count",
        "IF(integer_count = present_count, 'bigint', 'string') AS inferred_type",
        "max_length",
    )


def infer_typed_records(
    lines: DataFrame, exclude: Iterable[str] = (), max_columns: int | None = None
) -> DataFrame:
    """Parse one dump table into a column per attribute, inferring bigint where all values are integers.

    Spark column names are case-insensitive, so a name that collides with an earlier one gets a suffix.
    Very wide tables are slow to plan. If ``max_columns`` is set, only that many of the most frequent attributes
    become columns; the rest are kept as strings in the other_attributes map.
    """
    profile = profile_attributes(lines, exclude)
    overflow_columns = {}
    if max_columns is not None:
        profile = profile.orderBy(F.desc("present_count"), "attribute").limit(
            max_columns
        )
    attribute_types = dict(profile.select("attribute", "inferred_type").collect())
    if max_columns is not None:
        overflow_columns["other_attributes"] = F.map_filter(
            "attributes", lambda name, _: ~name.isin(*attribute_types)
        )
    columns = {"line_id": F.col("line_id")}
    for attribute, inferred_type in sorted(attribute_types.items()):
        name = attribute
        while name.lower() in columns or name.lower() in overflow_columns:
            name += "_"
        columns[name.lower()] = cast_field(
            Field(attribute, name, inferred_type), F.col("attributes")[attribute]
        )
    return (
        _with_attributes(lines, exclude)
        .withColumns(overflow_columns)
        .select(*columns.values(), *overflow_columns)
    )


def _with_attributes(lines: DataFrame, exclude: Iterable[str]) -> DataFrame:
    return lines.withColumn(
        "attributes", record_attributes("line_text", exclude)
    ).filter("attributes IS NOT NULL")


def is_boilerplate() -> Column:
    """Check whether a line is blank, the XML declaration or the table's root tag."""
    trimmed = trim_whitespace(F.regexp_replace("line_text", r"\A\uFEFF", ""))
    root_tags = [
        F.concat(F.lit(prefix), F.lower("dump_table"), F.lit(">"))
        for prefix in ("<", "</")
    ]
    return trimmed.isin(F.lit(""), *root_tags) | trimmed.startswith("<?xml")


def inspect_lines(lines: DataFrame) -> DataFrame:
    """Parse the dump once into a narrow table of line_id, dump_table, harmless, is_record and record_id."""
    parsed = lines.withColumn("record", parse_xml_attributes("line_text", ["Id"]))
    return materialize(
        parsed.select(
            "line_id",
            "dump_table",
            is_boilerplate().alias("harmless"),
            F.isnotnull("record").alias("is_record"),
            parse_integer("record.Id").alias("record_id"),
        )
    )


def find_invalid_lines(inspected: DataFrame) -> DataFrame:
    """Return (line_id, dump_table, reason) for invalid lines, where reason is malformed, no_id or superseded."""
    join_keys = ["dump_table", "record_id"]
    with_id = inspected.filter("record_id IS NOT NULL")
    versions = with_id.groupBy(*join_keys).agg(
        F.max("line_id").alias("last_line"), F.count("*").alias("issues")
    )
    duplicates = skew_join(
        with_id.filter("NOT harmless"),
        versions.filter("issues > 1"),
        join_keys,
        ["line_id"],
    )
    return union_by_name(
        inspected.filter("NOT harmless AND record_id IS NULL").selectExpr(
            "line_id", "dump_table", "IF(is_record, 'no_id', 'malformed') AS reason"
        ),
        duplicates.filter("line_id < last_line").selectExpr(
            "line_id", "dump_table", "'superseded' AS reason"
        ),
    )


def split_by_validity(
    lines: DataFrame, invalid_lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``lines`` into invalid lines with their reason, and valid lines excluding boilerplate.

    A Bloom filter limits the single join to invalid lines and about 1% of the others. The rest are never shuffled.
    """
    join_keys, (invalid_lines, invalid_count) = [
        "line_id",
        "dump_table",
    ], materialize_counted(invalid_lines)
    flagged = with_bloom_filter_flag(lines, invalid_lines, join_keys, invalid_count)
    candidates = materialize(
        flagged.filter("is_likely")
        .drop("is_likely")
        .join(invalid_lines, join_keys, "left")
    )
    valid_lines = union_by_name(
        flagged.filter("NOT is_likely"), candidates.filter("reason IS NULL")
    )
    return candidates.filter("reason IS NOT NULL"), valid_lines.filter(
        ~is_boilerplate()
    ).select(*lines.columns)
