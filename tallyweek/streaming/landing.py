"""Split each source file into multiple landing files, so that a stream can read it in several micro-batches.

A file may be redelivered with rows added, reordered or reissued. Each delivery is compared with the landed data,
which prevents double counting and also lets an interrupted load resume. Rows missing from a later delivery are
not deleted, so a truncated file cannot cause data loss.

Line positions are not comparable across deliveries, so a landed line's ``line_id`` is a struct that sorts by
export, then by delivery, then by position. Each delivery of a file therefore takes precedence over earlier ones.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweek.functions.values import trim_whitespace
from tallyweek.operators.frames import union_by_name
from tallyweek.operators.merge import missing_copies
from tallyweek.runtime.files import exists, get_content_summary
from tallyweek.runtime.stages import fingerprint, run_once
from tallyweek.sources.tables import SCHEMAS

_MIN_BYTES_PER_TASK = 4 << 20

_LINE_ID = "line_id struct<export: int, delivery: int, position: bigint>"

# ``copies`` is the number of events that a landed export line represents.
_LANDED_SCHEMAS = SCHEMAS | {
    "dump_lines": f"{_LINE_ID}, dump_table string, line_text string",
    "rep_json_lines": f"{_LINE_ID}, export_no int, line_text string, copies bigint",
}


def with_one_copy(lines: DataFrame) -> DataFrame:
    return lines.selectExpr("*", "1L AS copies")


def with_new_copies(lines: DataFrame, landed_lines: DataFrame) -> DataFrame:
    """Return each distinct export line with its last position and the number of occurrences not yet in ``landed_lines``.

    Events have no key and duplicates all count, so lines are compared by text and occurrence count. Leading and
    trailing whitespace, such as a different line ending, is ignored. Lines with no new occurrences are retained
    because their new position breaks ties between events with the same timestamp.
    """
    negated_counts = landed_lines.filter("copies > 0").selectExpr(
        "export_no", "line_text", "-copies AS copies"
    )
    grouped_lines = union_by_name(with_one_copy(lines), negated_counts).groupBy(
        "export_no", trim_whitespace("line_text").alias("line_text")
    )
    line_counts = grouped_lines.agg(
        F.max("line_id").alias("line_id"), F.expr("greatest(sum(copies), 0) AS copies")
    )
    return line_counts.filter("line_id IS NOT NULL")


@dataclass(frozen=True)
class LandingZone:
    """The landing directory for one table. Source files that are unchanged since their last load are skipped."""

    spark: SparkSession
    out_dir: str
    table: str
    batches: int

    @property
    def folder(self) -> str:
        return f"{self.out_dir}/landing/{self.table}"

    @property
    def schema(self) -> str:
        return _LANDED_SCHEMAS[self.table]

    def add_rows(self, path: str) -> None:
        """Append the rows of a Parquet file that have not been landed yet (multiset difference)."""

        def get_new_rows() -> DataFrame:
            source_rows = self._read(path)
            return (
                missing_copies(self._read(self.folder), source_rows)
                if exists(self.spark, self.folder)
                else source_rows
            )

        self._land(path, "rows", get_new_rows)

    def add_dump(self, path: str, lines: DataFrame, dump_table: str) -> None:
        """Append all ``lines`` read from ``path`` for a dump table.

        Previously seen lines are included, since a record may revert to values that an earlier delivery replaced.
        """

        def get_new_rows() -> DataFrame:
            delivery_no = self._deliveries(F.col("dump_table") == dump_table) + 1
            return lines.select(
                _line_id(0, delivery_no),
                F.lit(dump_table).alias("dump_table"),
                "line_text",
            )

        self._land(path, dump_table, get_new_rows)

    def add_exports(
        self, path: str, lines: DataFrame, export_no: int | None = None
    ) -> None:
        """Append the export ``lines`` read from ``path``. If ``export_no`` is omitted, ``lines`` must have that column."""
        export_filter = (
            F.lit(True) if export_no is None else F.col("export_no") == export_no
        )
        export_lines = (
            lines
            if export_no is None
            else lines.withColumn("export_no", F.lit(export_no))
        )

        def get_new_rows() -> DataFrame:
            if last_delivery_no := self._deliveries(export_filter):
                line_counts = with_new_copies(
                    export_lines, self._read(self.folder).filter(export_filter)
                )
            else:
                line_counts = with_one_copy(export_lines)
            return line_counts.select(
                _line_id(export_no or 0, last_delivery_no + 1),
                "export_no",
                "line_text",
                "copies",
            )

        self._land(path, "rows" if export_no is None else export_no, get_new_rows)

    def _deliveries(self, predicate: Column) -> int:
        """Return the latest delivery number among landed lines matching ``predicate``, or 0 if there are none."""
        if not exists(self.spark, self.folder):
            return 0
        return (
            self._read(self.folder)
            .filter(predicate)
            .selectExpr("coalesce(max(line_id.delivery), 0)")
            .first()[0]
        )

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path)

    def _land(
        self, path: str, source_id: str | int, get_new_rows: Callable[[], DataFrame]
    ) -> None:
        def append_new_rows() -> None:
            num_tasks = math.ceil(
                get_content_summary(self.spark, path).byte_count / _MIN_BYTES_PER_TASK
            )
            num_tasks = min(
                max(num_tasks, 1), self.spark.sparkContext.defaultParallelism
            )
            get_new_rows().repartition(self.batches * num_tasks).write.mode(
                "append"
            ).parquet(self.folder)

        run_once(
            self.spark,
            self.out_dir,
            f"land-{self.table}-{source_id}",
            append_new_rows,
            fingerprint(self.spark, path),
        )


def _line_id(export_no: int, delivery_no: int) -> Column:
    return F.expr(
        f"named_struct('export', {export_no}, 'delivery', {delivery_no}, 'position', line_id) AS line_id"
    )
