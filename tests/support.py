"""Test helpers for writing small datasets, comparing results with expected rows and inspecting query plans."""

import json
import math
from collections import Counter, namedtuple
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyweek.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ltz": pa.timestamp("us"),
}


def write_rows(path: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Write row tuples to Parquet with the named table's schema, padding short rows with nulls."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, SCHEMAS[table_name].split(","))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=False)) for row in rows], schema
        ),
        path,
    )


@dataclass(frozen=True)
class Site:
    """A directory of Parquet tables that tests can read without Spark."""

    folder: Path

    @classmethod
    def of(cls, folder: Path, **tables: Iterable[tuple]) -> "Site":
        for name in SCHEMAS:
            write_rows(folder / f"{name}.parquet", name, tables.get(name, ()))
        return cls(folder)

    @property
    def path(self) -> str:
        return str(self.folder)

    def rows(self, table_name: str) -> list:
        return collect_rows(pq.read_table(self.folder / f"{table_name}.parquet"))

    def sql(self, query: str) -> pa.Table:
        with duckdb.connect() as conn:
            for name in SCHEMAS:
                conn.read_parquet(f"{self.folder}/{name}.parquet").create_view(name)
            return conn.sql(query).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table) -> list:
    """Collect rows as named tuples, converting timestamps to naive UTC and lists to tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    row_type = namedtuple("Row", table.column_names, rename=True)
    return [
        row_type(*map(_normalize_value, values))
        for values in zip(
            *(column.to_pylist() for column in table.columns), strict=True
        )
    ]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding."""
    actual_counts = Counter(map(tuple, collect_rows(actual_df)))
    expected_counts = Counter(map(tuple, expected))
    unexpected, missing = (
        sorted(diff.elements(), key=_non_float_sort_key)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(unexpected) == len(
        missing
    ), f"unexpected {unexpected[:5]}, missing {missing[:5]}"
    for row, expected_row in zip(unexpected, missing, strict=True):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} is not {expected_row}"


def assert_matches_sql(actual_df: DataFrame, site: Site, query: str) -> None:
    expected = site.sql(query)
    assert expected.num_rows, "the tables give this statement nothing to check"
    assert actual_df.columns == expected.column_names
    assert_rows_equal(actual_df, collect_rows(expected))


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _is_close(value, wanted) -> bool:
    if isinstance(value, float) and wanted is not None:
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return value == wanted


def read_output_lines(folder: str) -> list[str]:
    """Read all lines from a text output directory in part-file order."""
    return [
        line
        for part in sorted(Path(folder).glob("part-*"))
        for line in part.read_text().split("\n")[:-1]
    ]


def read_report(folder: str, name: str) -> dict:
    return json.loads(Path(folder, "reports", f"{name}.json").read_text())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


Scan = namedtuple("Scan", "location columns is_shuffled")


def get_file_scans(df: DataFrame) -> list[Scan]:
    """Return the plan's file scans, flagging those that are shuffled before being combined with another table.

    Adaptive query execution (AQE) must be disabled.
    """

    def collect_scans(node) -> list[Scan]:
        if node.nodeName().startswith("Scan parquet"):
            location = node.relation().location().rootPaths().mkString(" ")
            return [Scan(location, set(node.requiredSchema().fieldNames()), False)]
        children = node.children()
        scans = [
            scan
            for i in range(children.size())
            for scan in collect_scans(children.apply(i))
        ]
        is_single_table = (
            len({scan.location.partition("/v0")[0] for scan in scans}) == 1
        )
        is_single_table_exchange = is_single_table and node.nodeName().endswith(
            "Exchange"
        )
        return [
            scan._replace(is_shuffled=scan.is_shuffled or is_single_table_exchange)
            for scan in scans
        ]

    return collect_scans(df._jdf.queryExecution().executedPlan())


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total output row count of its file scans. AQE must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if scan.nodeName().startswith("Scan")
    )


def get_max_aggregate_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the largest output row count of any aggregate in its plan. AQE must be disabled."""

    def get_max_rows(node) -> int:
        node_rows = (
            node.metrics().apply("numOutputRows").value()
            if node.nodeName().endswith("Aggregate")
            else 0
        )
        return max(
            [
                node_rows,
                *(
                    get_max_rows(node.children().apply(i))
                    for i in range(node.children().size())
                ),
            ]
        )

    df.collect()
    return get_max_rows(df._jdf.queryExecution().executedPlan())


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""

    def count_records_written(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_records_written(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_records_written(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            count_records_written(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan())


def pop_skipped_stages(caplog) -> set[str]:
    """Return the stages skipped since the last call and clear the captured logs."""
    stages = {
        record.args[0]
        for record in caplog.records
        if record.msg.startswith("skipping finished stage")
    }
    caplog.clear()
    return stages
