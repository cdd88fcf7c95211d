"""Versioned tables that use Spark's hash bucketing, for large state that is repeatedly joined on its key.

All live versions of a table share the same bucketing, so Spark uses bucketed joins between them and with any
DataFrame repartitioned by ``aligned``. Stored rows are never shuffled for reads, new-key detection or compaction.
Within a bucket, rows are sorted and split into ranges, so a predicate on the sort columns skips non-matching files
and Parquet pages.

Each version stores its data rows separately from its tombstones (``marks``). A tombstone holds a few columns of an
earlier row that the version replaces. Inserts write no tombstones, so even millions add no merge-on-read overhead.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweek.operators.frames import create_small_df
from tallyweek.runtime.files import get_content_summary, glob_paths, qualify_path
from tallyweek.sources.versioned import (
    PAGE_OPTIONS,
    SNAPSHOT,
    WRITE_OPTIONS,
    Version,
    VersionedTable,
)

# Each task reads one bucket. Buckets go below the target size only to use all available cores.
BUCKET_BYTES = 512 << 20
_MIN_BUCKET_BYTES = 4 << 20

# Reads hold one bucket's tombstones in memory. Exceeding this compressed size per bucket triggers compaction.
MARK_BYTES = 4 << 20

_ROWS, _MARKS = "rows", "marks"
_RANGE_OPTIONS = {"maxRecordsPerFile": 1_000_000, "partitionOverwriteMode": "static"}


class BucketedTable(VersionedTable):
    """A bucketed table with a unique, non-null ``key``.

    ``order`` is the sort order within a bucket. Tombstones store only the key and the ``marked`` columns, so
    ``order``, ``shard`` and ``read`` predicates may reference only those. Call ``make_room`` before a large write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        marked: Sequence[str] = (),
        order: Sequence[Column] = (),
        shard: Column | None = None,
        buckets: int = 2,
    ):
        super().__init__(spark, qualify_path(spark, path), schema, shard)
        self.key = key
        self._marked = [key, *marked]
        self._order = {f"_order_{index}": column for index, column in enumerate(order)}
        self._new_buckets = buckets
        self._layout, self._open = cache(self._layout), cache(self._open)

    @property
    def buckets(self) -> int:
        bucket_counts = (
            count
            for version in self._live()
            for count, _ in self._layout(version).values()
        )
        return next(bucket_counts, self._new_buckets)

    def make_room(self, incoming_bytes: int = 0) -> None:
        """Update the target bucket count for ``incoming_bytes`` more data. Rebucket if the count more than doubles."""
        total_bytes = self._size(_ROWS) + incoming_bytes
        parallelism = min(
            math.ceil(total_bytes / _MIN_BUCKET_BYTES),
            self.spark.sparkContext.defaultParallelism,
        )
        self._new_buckets = max(
            math.ceil(total_bytes / BUCKET_BYTES), parallelism, self.buckets
        )
        if self._is_outgrown():
            self._merge_all()

    def aligned(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` to match the table's bucketing. Otherwise Spark may shuffle the table side of a join."""
        return rows.repartition(self.buckets, self.key)

    def keys(self) -> DataFrame:
        """Return each key once per live version that contains it. Unlike ``read``, this does not apply tombstones."""
        return self._part(self._live(), _ROWS).select(self.key)

    def unknown(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose key is not in the table. The input must not be skewed on the key."""
        # Use a left join and a filter, because Spark would push an anti join below the repartition.
        existing_keys = self.keys().selectExpr("*", "true AS _known")
        return (
            self.aligned(rows)
            .join(existing_keys, self.key, "left")
            .filter("_known IS NULL")
            .drop("_known")
        )

    def lookup(self, rows: DataFrame, wanted: Column | str = "true") -> DataFrame:
        """Return the stored rows that match the ``wanted`` predicate and whose key appears in ``rows``."""
        keys = self.aligned(rows.select(self.key).distinct())
        return self.read(wanted).join(keys.hint("shuffle_hash"), self.key, "left_semi")

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append rows whose keys must be new (see ``unknown``) and return a scan of them. Idempotent per ``label``."""
        return self._store(self._own_columns(rows), label)

    def upsert(
        self, rows: DataFrame, label: str | None = None, replaced: str | None = None
    ) -> DataFrame:
        """Upsert ``rows`` by key and return a scan of them.

        ``replaced`` is a SQL expression for a struct of the previous row's key and ``marked`` columns, or null if
        there was no previous row. If it is omitted, those columns must be the same in the old and new rows.
        """
        old = replaced or f"struct({', '.join(self._marked)})"
        exploded = rows.selectExpr(
            "*", f"explode(IF({old} IS NULL, array(NULL), array(NULL, {old}))) AS _old"
        )
        columns = (
            f"IF(_old IS NULL, {name}, {f'_old.{name}' if name in self._marked else 'NULL'}) AS {name}"
            for name in self._own_columns(rows).columns
        )
        return self._store(
            exploded.selectExpr(*columns, "IF(_old IS NULL, NULL, true) AS _removed"),
            label,
        )

    def _current(self, wanted: Column | str) -> DataFrame:
        rows = self._part(self._live(), _ROWS).filter(wanted)
        if self._size(_MARKS):
            tombstones = (
                self._part(self._live(), _MARKS)
                .filter(wanted)
                .selectExpr(f"{self.key} AS _key", "_version AS _at")
            )
            tombstones = tombstones.hint(
                "merge" if self._has_many_marks() else "shuffle_hash"
            )
            rows = rows.join(
                tombstones, F.expr(f"{self.key} = _key AND _version < _at"), "left_anti"
            )
        return rows.selectExpr(*self.columns)

    def _tidy(self) -> None:
        self.make_room()
        if self._has_many_marks():
            self._merge_all()
        super()._tidy()

    def _has_many_marks(self) -> bool:
        return self._size(_MARKS) > MARK_BYTES * self.buckets

    def _is_outgrown(self) -> bool:
        return self._new_buckets > 2 * self.buckets

    def _size(self, part: str) -> int:
        return sum(
            self._layout(version)[part][1]
            for version in self._live()
            if part in self._layout(version)
        )

    def _clustered(self, rows: DataFrame) -> DataFrame:
        return rows

    def _save(self, rows: DataFrame, version: Version) -> None:
        num_buckets = (
            self._new_buckets
            if version.kind == SNAPSHOT and self._is_outgrown()
            else self.buckets
        )
        part_expr = (
            f"IF(_removed, '{_MARKS}', '{_ROWS}')"
            if "_removed" in rows.columns
            else f"'{_ROWS}'"
        )
        layout_columns = {
            **self._order,
            "buckets": F.lit(num_buckets),
            "part": F.expr(part_expr),
        }
        writer = (
            self._with_shard(rows.repartition(num_buckets, self.key))
            .withColumns(layout_columns)
            .write
        )
        writer = writer.options(
            **WRITE_OPTIONS, **PAGE_OPTIONS, **_RANGE_OPTIONS
        ).bucketBy(num_buckets, self.key)
        if self._order:
            writer = writer.sortBy(*self._order)
        with _temp_table_name(self.spark) as table_name:
            writer.saveAsTable(
                table_name,
                "parquet",
                partitionBy=["buckets", "part"],
                path=version.path,
            )

    def _added(self, version: Version) -> DataFrame:
        return self._part([version], _ROWS)

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        return self._part(versions, _ROWS).union(self._part(versions, _MARKS))

    def _part(self, versions: Sequence[Version], part: str) -> DataFrame:
        return self._open(
            tuple(version for version in versions if part in self._layout(version)),
            part,
        )

    def _layout(self, version: Version) -> dict[str, tuple[int, int]]:
        """Return the bucket count and size in bytes of each ``part`` partition in the version."""
        layout = {}
        for partition_dir in glob_paths(self.spark, f"{version.path}/buckets=*/part=*"):
            num_buckets, part = (
                segment.partition("=")[2] for segment in partition_dir.split("/")[-2:]
            )
            layout[part] = (
                int(num_buckets),
                get_content_summary(self.spark, partition_dir).byte_count,
            )
        return layout

    def _open(self, versions: tuple[Version, ...], part: str) -> DataFrame:
        """Read the ``part`` partition of the given versions as a single bucketed scan."""
        if not versions:
            return create_small_df(self.spark, [], self._schema)
        num_buckets, _ = self._layout(versions[0])[part]
        version_dirs = ",".join(version.path.rpartition("/")[2] for version in versions)
        with _temp_table_name(self.spark) as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({self._schema}) USING parquet "
                f"CLUSTERED BY ({self.key}) INTO {num_buckets} BUCKETS LOCATION :folders",
                {
                    "folders": f"{self.path}/{{{version_dirs}}}/buckets={num_buckets}/part={part}"
                },
            )
            return self.spark.table(table_name).select("*")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique catalog table name and drop the table on exit.

    Spark reads bucketing metadata only from its catalog. The table is external, so dropping it keeps the files.
    """
    table_name = f"tallyweek_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
