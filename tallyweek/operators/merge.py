"""Change detection and merging between a stored table and an incoming batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweek.operators.frames import (
    repartition_by_row_count,
    null_safe_join,
    repeated,
    union_by_name,
)
from tallyweek.operators.ordering import Totals
from tallyweek.operators.screen import screened
from tallyweek.runtime.scratch import materialize_counted


def with_change_type(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Mark each row of ``after`` as inserted, updated or unchanged, using null-safe comparison."""
    row_struct = f"struct({', '.join(after.columns)})"
    previous = before.selectExpr(key, f"{row_struct} AS earlier")
    return after.join(previous, key, "left").selectExpr(
        *after.columns,
        f"""CASE WHEN earlier IS NULL THEN 'inserted'
                 WHEN earlier <=> {row_struct} THEN 'unchanged'
                 ELSE 'updated' END AS change_type""",
    )


def with_unchanged(changed: DataFrame, before: DataFrame, key: str) -> DataFrame:
    """Union the ``changed`` rows, which have a change_type, with the other rows of ``before`` marked as unchanged."""
    unchanged = before.join(changed.select(key), key, "left_anti")
    return changed.unionByName(unchanged.selectExpr("*", "'unchanged' AS change_type"))


def field_changes(
    before: DataFrame, after: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Return (key, field_name, old_value, new_value) for each field that differs between rows with the same key."""
    row_struct = f"struct({', '.join(fields)})"
    joined = before.selectExpr(key, f"{row_struct} AS old").join(
        after.selectExpr(key, f"{row_struct} AS new"), key
    )
    stack_args = ", ".join(
        f"'{name}', string(old.{name}), string(new.{name})" for name in fields
    )
    unpivoted = joined.filter("NOT old <=> new").selectExpr(
        key, f"stack({len(fields)}, {stack_args}) AS (field_name, old_value, new_value)"
    )
    return unpivoted.filter("NOT old_value <=> new_value")


def accumulate_totals(
    stored: DataFrame, increments: DataFrame, key: Sequence[str], totals: Totals
) -> DataFrame:
    """Merge ``increments`` with the stored totals and return the new totals for the affected keys only."""
    affected = null_safe_join(stored, increments, key, "left_semi")
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in totals.items()]
    return union_by_name(affected, increments).groupBy(*key).agg(*agg_exprs)


def missing_copies(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the rows to append so that ``stored`` has at least as many copies of each row as ``incoming``.

    Stored rows are prefiltered at the scan, so few non-matching rows are aggregated. These false positives
    get a negative net count and produce no output. Duplicates are shuffled as counts, and large counts are split
    into chunks before being exploded back into rows.
    """
    columns = stored.columns
    # Equal values have equal hashes only if their types are equal too.
    casts = [
        F.col(field.name).cast(field.dataType)
        for field in stored.union(incoming.select(*columns)).schema
    ]
    incoming, count = materialize_counted(
        incoming.select(*casts).groupBy(*columns).agg(F.count("*").alias("copies"))
    )
    existing = (
        screened(stored.select(*casts), incoming, columns, count)
        .groupBy(*columns)
        .agg(F.expr("-count(1) AS copies"))
    )
    signed_counts = repartition_by_row_count(
        union_by_name(incoming, existing), count, *columns
    )
    return repeated(
        signed_counts.groupBy(*columns).agg(F.sum("copies").alias("copies")), "copies"
    ).select(*columns)
