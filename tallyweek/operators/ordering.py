"""Row indexes and running totals that avoid moving a whole table, or all of a user's rows, into one partition."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyweek.functions.times import utc_date
from tallyweek.operators.frames import null_safe_join, create_small_df, union_by_name
from tallyweek.operators.skew import skew_join
from tallyweek.runtime.scratch import checkpoint

# Maps column names to aggregate functions that can be reapplied to their own partial results, such as sum or max.
Totals = Mapping[str, Callable[[str], Column]]

_ROWS_PER_BLOCK = 1 << 10


def with_global_index(
    rows: DataFrame, order_by: Sequence[str], index_col: str
) -> DataFrame:
    """Add a consecutive 0-based index ordered by ``order_by``, which must uniquely identify a row.

    Each range partition is numbered independently and then offset by the sizes of the preceding
    partitions. Only those sizes, one per shuffle partition, are collected to the driver.
    """
    sorted_rows = rows.orderBy(*order_by)
    indexed = checkpoint(
        sorted_rows.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _number",
        )
    )
    offsets, rows_before = [], 0
    for partition_id, min_id, size in sorted(
        indexed.groupBy("_range").agg(F.min("_number"), F.count("*")).collect()
    ):
        offsets.append((partition_id, rows_before - min_id))
        rows_before += size
    offsets_df = F.broadcast(
        create_small_df(rows.sparkSession, offsets, "_range int, _shift bigint")
    )
    return indexed.join(offsets_df, "_range").selectExpr(
        *rows.columns, f"_number + _shift AS {index_col}"
    )


def with_group_index(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``place``, a 0-based index within each group in the given order, and group_size. Null keys form a group.

    ``rows`` should be materialized. Ties are broken arbitrarily, so even a group of identical rows is
    distributed across tasks. Group bounds are joined per block of positions, so a large group is never a hot key.
    """
    rows_with_id = rows.withColumn("_copy", F.monotonically_increasing_id())
    indexed = with_global_index(
        rows_with_id, [*group_by, *order_by, "_copy"], "_position"
    )
    bounds = indexed.groupBy(*group_by).agg(
        F.min("_position").alias("_first"), F.max("_position").alias("_last")
    )
    blocks = bounds.selectExpr(
        "*",
        f"explode(sequence(_first div {_ROWS_PER_BLOCK}, _last div {_ROWS_PER_BLOCK})) AS _block",
    )
    indexed = indexed.selectExpr("*", f"_position div {_ROWS_PER_BLOCK} AS _block")
    return null_safe_join(indexed, blocks, [*group_by, "_block"], "inner").selectExpr(
        *rows.columns, "_position - _first AS place", "_last - _first + 1 AS group_size"
    )


def running_totals(
    entries: DataFrame,
    time_col: str,
    totals: Totals,
    inclusive: bool = True,
    wanted: str = "true",
    key: str = "user_id",
    day_figures: Sequence[str] = (),
    wanted_days: str = "true",
) -> DataFrame:
    """Compute running totals per ``key`` at each timestamp where an entry matches the ``wanted`` predicate.

    Entries with the same timestamp are aggregated first, and count towards that timestamp only if ``inclusive``.
    Each day is then accumulated independently, starting from a carry-forward row with the key's totals for earlier
    days, so a window holds at most one key's days or one day's timestamps. The per-timestamp rows are shuffled by
    day only once. Only days with a matching entry get a carry-forward row.

    ``wanted_days`` is a predicate on the totals before a day and on ``day_figures``, which are aggregates over that
    day's per-timestamp rows. Days that fail it produce no rows, but still count towards later totals.
    """
    agg_exprs = [
        agg_func(name).alias(name)
        for name, agg_func in {"_wanted": F.bool_or, **totals}.items()
    ]

    def accumulate(
        rows: DataFrame, window_spec: WindowSpec, frame_end: int
    ) -> DataFrame:
        window = window_spec.rowsBetween(Window.unboundedPreceding, frame_end)
        return rows.withColumns(
            {name: agg_func(name).over(window) for name, agg_func in totals.items()}
        )

    per_timestamp = (
        entries.withColumn("_wanted", F.expr(wanted))
        .groupBy(key, time_col)
        .agg(*agg_exprs)
    )
    per_timestamp = per_timestamp.repartition(key, utc_date(time_col))
    # A union preserves partitioning only if both sides use the same expressions, so split the time into _day and _micros.
    per_timestamp = per_timestamp.withColumns(
        {"_day": utc_date(time_col), "_micros": F.unix_micros(time_col)}
    ).drop(time_col)

    # The daily aggregate uses the same columns as the per-timestamp rows, which lets Spark reuse one shuffle for both.
    per_day = per_timestamp.groupBy(key, "_day").agg(
        *agg_exprs, *map(F.expr, day_figures)
    )
    carry_forward = (
        accumulate(per_day, Window.partitionBy(key).orderBy("_day"), -1)
        .filter("_wanted")
        .filter(wanted_days)
    )
    carry_forward = carry_forward.select(key, "_day", *totals).repartition(key, "_day")

    # A carry-forward row has a null timestamp, so it sorts first in any day that has one.
    day_window = Window.partitionBy(key, "_day").orderBy("_micros")
    cumulative = accumulate(
        union_by_name(per_timestamp, carry_forward), day_window, 0 if inclusive else -1
    )
    cumulative = cumulative.withColumn(
        "_opened", F.first("_micros").over(day_window).isNull()
    )
    selected = cumulative.filter("_opened AND _wanted AND _micros IS NOT NULL")
    return selected.select(key, F.timestamp_micros("_micros").alias(time_col), *totals)


def join_totals_as_of(
    posts: DataFrame, entries: DataFrame, time_col: str, totals: Totals
) -> DataFrame:
    """As-of join each post to the totals of its user's strictly earlier entries, or null if there are none.

    Both sides must have user_id and a non-null ``time_col``.
    """
    combined = union_by_name(
        entries, posts.selectExpr("user_id", time_col, "true AS _is_post")
    )
    prior_totals = running_totals(
        combined, time_col, totals, inclusive=False, wanted="_is_post"
    )
    return skew_join(
        posts, prior_totals, ["user_id", time_col], spread_by=["post_id"], how="left"
    )
