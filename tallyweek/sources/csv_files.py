"""CSV outputs that round-trip losslessly. Each is a directory of part files that all have a header row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

# Spark reads a quoted empty string as null unless nullValue is overridden. Unquoted empty fields remain null.
_NULL_SENTINEL = "\x00null\x00"


def write_csv(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``<folder>/<name>.csv``, overwriting any existing output, and return a scan of it."""
    rows.write.mode("overwrite").options(**_DIALECT).csv(f"{folder}/{name}.csv")
    return read_csv(rows.sparkSession, folder, name, rows.schema)


def read_csv(
    spark: SparkSession, folder: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read ``write_csv`` output, distinguishing nulls from empty strings and preserving multiline values."""
    reader = spark.read.schema(schema).options(
        **_DIALECT, multiLine="true", nullValue=_NULL_SENTINEL
    )
    return reader.csv(f"{folder}/{name}.csv")


def write_matrix(
    lines: DataFrame, values: Column, week_count: int, folder: str, name: str
) -> None:
    """Write user_id and the array ``values`` as CSV with one column per week.

    Each row is concatenated into one string, so the plan has a single column regardless of the number of weeks.
    """
    header = ",".join(["user_id", *map(str, range(week_count))])
    csv_line = F.array_join(F.array_prepend(values, F.col("user_id")), ",")
    lines.select(csv_line.alias(header)).write.mode("overwrite").csv(
        f"{folder}/{name}.csv", header=True, sep="\t"
    )


def read_matrix(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``write_matrix`` output as (user_id, weekly_values)."""
    lines = spark.read.text(f"{folder}/{name}.csv").filter(
        "NOT startswith(value, 'user_id')"
    )
    cells = lines.selectExpr("CAST(split(value, ',') AS array<bigint>) AS cells")
    return cells.selectExpr(
        "cells[0] AS user_id", "slice(cells, 2, size(cells)) AS weekly_values"
    )
