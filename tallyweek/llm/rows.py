"""Helpers for passing input rows through joins without column name collisions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Composite key that distinguishes documents even when ids are null or duplicated. All three columns are non-null.
DOCUMENT_KEY = ["lacks_id", "known_id", "text_hash"]


def document_key() -> list[Column]:
    """Build the ``DOCUMENT_KEY`` columns from doc_id and text. They sort by id, with null ids last."""
    return [
        F.col("doc_id").isNull().alias("lacks_id"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("known_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def pack_rows(rows: DataFrame, *working_columns: Column | str) -> DataFrame:
    """Pack each row into the struct column ``row`` and select ``working_columns`` alongside it."""
    return rows.select(F.struct("*").alias("row"), *working_columns)


def unpack_rows(packed_df: DataFrame, **added: Column) -> DataFrame:
    """Expand the ``row`` struct and include the ``added`` columns, replacing any with the same names."""
    return select_with_columns(
        packed_df,
        [(name, F.col("row")[name]) for name in packed_df.schema["row"].dataType.names],
        **added,
    )


def select_with_columns(
    rows: DataFrame, base_columns: Iterable[tuple[str, Column]], **added: Column
) -> DataFrame:
    """Select the named ``base_columns`` and the ``added`` columns, which replace any with the same names."""
    selected_columns = [
        added.pop(name.lower(), column).alias(name) for name, column in base_columns
    ]
    return rows.select(
        *selected_columns, *(column.alias(name) for name, column in added.items())
    )


def isolate_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Select the named columns and nest all others in the struct column ``rest``, so operators cannot affect them."""
    other_columns = [
        F.col(f"`{name.replace('`', '``')}`")
        for name in rows.columns
        if name not in names
    ]
    return rows.select(*names, F.struct(*other_columns or [F.lit(0)]).alias("rest"))


def restore_columns(isolated_df: DataFrame, original_df: DataFrame) -> DataFrame:
    """Undo ``isolate_columns(original_df, ...)``, keeping changes to the named columns and dropping added ones."""
    nested_names = isolated_df.schema["rest"].dataType.names
    return isolated_df.select(
        *(
            F.col("rest")[name].alias(name) if name in nested_names else name
            for name in original_df.columns
        )
    )
