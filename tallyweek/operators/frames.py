"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maximum number of copies of a row generated from a single chunk.
_COPIES_PER_CHUNK = 100_000

# Target number of narrow rows per aggregation task.
ROWS_PER_PART = 500_000


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_optimizer_barrier(rows: DataFrame, column: str) -> DataFrame:
    """Force an expensive column to be evaluated at this point in the plan.

    The optimizer inlines a column's expression into every filter on it, so text would be parsed up to three
    times per row. It does not inline through a generator, and exploding a single-element array is cheap.
    """
    return rows.withColumn(column, F.explode(F.array(column)))


def repeated(rows: DataFrame, copies: str) -> DataFrame:
    """Replicate each row by its ``copies`` column, adding a 0-based copy_no. Large counts are split across tasks."""
    chunks = rows.where(f"{copies} > 0")
    chunks = chunks.selectExpr(
        "*", f"explode(sequence(0L, {copies} - 1, {_COPIES_PER_CHUNK})) AS _made"
    )
    copy_no_expr = f"explode(sequence(_made, least(_made + {_COPIES_PER_CHUNK}, {copies}) - 1)) AS copy_no"
    return chunks.repartition(partition_count(rows), *chunks.columns).selectExpr(
        *rows.columns, copy_no_expr
    )


def partition_count(rows: DataFrame) -> int:
    """Return the session's shuffle partition count. Passing it explicitly stops AQE coalescing small partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_row_count(rows: DataFrame, row_count: int, *key: str) -> DataFrame:
    """Repartition by key, scaling the number of partitions with the approximate ``row_count``.

    Use this before a high-cardinality aggregation, whose tasks would otherwise hold a whole input split in memory.
    """
    num_partitions = row_count // ROWS_PER_PART + 1
    return (
        rows.repartition(num_partitions, *key)
        if num_partitions > partition_count(rows)
        else rows.repartition(*key)
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on ``key`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {name: f"_right_{name}" for name in key}
    condition = " AND ".join(
        f"{name} <=> {alias}" for name, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of known size from a few driver-side rows, such as model coefficients."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
