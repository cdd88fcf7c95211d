"""The study panel: eight metrics for every established poster in every week."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweek.operators.facts import filter_by_users
from tallyweek.operators.frames import repartition_by_row_count, union_by_name
from tallyweek.operators.weekly import (
    METRICS,
    activity_metrics,
    fill_weeks,
    materialize_weeks,
    metrics_from_combined_counts,
)


@dataclass(frozen=True)
class Panel:
    """A sparse user-by-week panel. Zeros are filled in only when a dense view is requested.

    ``activity`` has one row per user and active week. Rows with an unparseable timestamp or dated before
    week 0 are bucketed into week -1: they contribute to no cell, but such a post still qualifies its owner as a poster.
    ``last_week`` is the latest week of any user, poster or not, and -1 if there is none.
    """

    activity: DataFrame
    last_week: int

    @classmethod
    def of(cls, users: DataFrame, posts: DataFrame, events: DataFrame) -> "Panel":
        """Build the panel for the ``users`` who own at least one post."""
        return cls(
            *materialize_weeks(
                filter_by_users(activity_metrics(posts, events, _cell_key()), users)
            )
        )

    @classmethod
    def from_counts(
        cls,
        post_counts: DataFrame,
        event_counts: DataFrame,
        row_count: int | None = None,
    ) -> "Panel":
        """Build the panel for the users in the stored ``post_counts`` and ``event_counts`` tables.

        Passing the combined ``row_count`` of the two tables avoids an extra scan.
        """
        counts = union_by_name(post_counts, event_counts)
        partitioned = repartition_by_row_count(
            counts, counts.count() if row_count is None else row_count, "user_id"
        )
        return cls(
            *materialize_weeks(metrics_from_combined_counts(partitioned, _cell_key()))
        )

    @property
    def week_count(self) -> int:
        return self.last_week + 1

    def poster_count(self) -> int:
        return self.activity.filter("posts > 0").select("user_id").distinct().count()

    def cells(self) -> DataFrame:
        """Return the posters' sparse rows, including week -1, partitioned by user."""
        with_max_posts = self.activity.withColumn(
            "most_posts", F.max("posts").over(Window.partitionBy("user_id"))
        )
        return with_max_posts.filter("most_posts > 0").selectExpr(
            "user_id", "week_id", *METRICS
        )

    def dense(self) -> DataFrame:
        """Return one row per poster and week from 0 to ``last_week``, with empty cells zero-filled."""
        return self.filled(self.cells()).drop("idle_weeks")

    def filled(self, cells: DataFrame) -> DataFrame:
        """Densify ``cells()`` output as ``dense`` does, forward-filling any extra columns across the idle_weeks."""
        return fill_weeks(cells, self.last_week, METRICS, from_week_zero=True).filter(
            "week_id >= 0"
        )

    def by_user(self, columns: Sequence[str] = METRICS) -> DataFrame:
        """Return the posters sorted by user_id, each with ``cells``: their active weeks, which ``line`` densifies.

        A single range shuffle serves both the grouping and the sort.
        """
        cell_expr = f"IF(week_id >= 0, struct(week_id, {', '.join(columns)}), NULL)"
        return (
            self.activity.repartitionByRange("user_id")
            .groupBy("user_id")
            .agg(
                F.expr(f"sort_array(collect_list({cell_expr})) AS cells"),
                F.max("posts").alias("most_posts"),
            )
            .filter("most_posts > 0")
            .drop("most_posts")
            .sortWithinPartitions("user_id")
        )

    def line(self, column: str) -> Column:
        """Return an expression over ``by_user`` that builds a zero-filled array of the column's ``week_count`` values."""
        zeros_before = "array_repeat(0L, int(cell.week_id - IF(place = 0, 0, cells[place - 1].week_id + 1)))"
        segments = f"transform(cells, (cell, place) -> concat({zeros_before}, array(cell.{column})))"
        zeros_after = f"array_repeat(0L, int({self.last_week} - coalesce(array_max(cells.week_id), -1)))"
        return F.expr(f"concat(flatten({segments}), {zeros_after})")


def _cell_key() -> list[str | Column]:
    return ["user_id", F.expr("greatest(week_id, -1) AS week_id")]
