"""Intermediate JSON Lines files passed between stages: Users, Posts, PostHistory, Votes and Reps.

Each ``<Table>.json`` is written as a directory of part files. The reader also accepts a single file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweek.operators.layouts import LAYOUTS, cast_field


def json_path(folder: str, table: str) -> str:
    return f"{folder}/{table}.json"


def write_json_table(rows: DataFrame, folder: str, table: str) -> None:
    """Write the columns declared in the table's layout under their JSON field names, omitting nulls."""
    fields = [field for field in LAYOUTS[table] if field.column in rows.columns]
    records = rows.selectExpr(
        *(f"{field.column} AS {field.attribute}" for field in fields)
    )
    records.write.mode("overwrite").json(
        json_path(folder, table), ignoreNullFields=True
    )


def read_json_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table using its declared layout.

    Fields are read as strings and then cast, so a malformed value becomes null without affecting the rest of the row.
    """
    fields = LAYOUTS[table]
    schema = ", ".join(f"{field.attribute} string" for field in fields)
    records = spark.read.schema(schema).json(json_path(folder, table))
    return records.select(
        *(cast_field(field, F.col(field.attribute)) for field in fields)
    )
