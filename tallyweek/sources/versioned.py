"""Versioned Parquet tables with atomic commits.

Each write creates a numbered directory, which is committed once Spark adds its ``_SUCCESS`` marker. Readers
ignore uncommitted directories left by interrupted jobs. Nothing is overwritten or deleted, so a DataFrame
read before a commit stays valid after it. Concurrent writers to the same table are not supported.

A table may define a shard expression that clusters rows which change together, such as those of one day,
within its files. ``near`` then reads only the shards that a batch touches.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyweek.operators.frames import null_safe_join, create_small_df, union_by_name
from tallyweek.runtime.files import get_content_summary, glob_paths
from tallyweek.runtime.scratch import materialize_with_metric

SNAPSHOT = "whole"
_CHANGES = "changes"

# A compacted version holds the rows of all versions starting at the version number in its label.
_COMPACTED = "merged"

# Compact recent versions when the number of live versions exceeds this, to keep reads cheap.
COMPACT_AFTER = 32

# Shard IDs are taken modulo this value, which bounds the list of shards that a batch touches.
_NUM_SHARDS = 4096

# Parquet skips pages based on their statistics, so smaller pages improve data skipping.
PAGE_OPTIONS = {"parquet.page.row.count.limit": 1_000}
WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


class Version(NamedTuple):
    path: str
    number: int
    kind: str
    label: str

    @classmethod
    def at(cls, path: str) -> "Version":
        number, kind, label = path.rpartition("/v")[2].split("_", 2)
        return cls(path, int(number), kind, label)

    @property
    def covers_from(self) -> int:
        return (
            0
            if self.kind == SNAPSHOT
            else int(self.label) if self.kind == _COMPACTED else self.number
        )


class VersionedTable:
    """Base class that tracks a table's versions. Subclasses define how writes affect existing rows."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, shard: Column | None = None
    ):
        self.spark = spark
        self.path = path
        self.columns = StructType.fromDDL(schema).names
        self._shard = shard
        self._schema = f"{schema}, _version bigint, _removed boolean, _shard int"
        version_glob = f"{path}/v[0-9]*_*_*"
        markers = glob_paths(spark, f"{version_glob}/_SUCCESS")
        self._versions = [
            Version.at(marker.removesuffix("/_SUCCESS")) for marker in markers
        ]
        self._last_number = max(
            (
                Version.at(version_dir).number
                for version_dir in glob_paths(spark, version_glob)
            ),
            default=0,
        )

    def exists(self) -> bool:
        return bool(self._versions)

    @property
    def version(self) -> int:
        """The latest committed version number, or 0 if there is none."""
        return max((version.number for version in self._versions), default=0)

    def has(self, label: str) -> bool:
        """Return whether a version with this label has been committed."""
        return any(version.label == label for version in self._versions)

    def labels(self, prefix: str) -> list[str]:
        """Return the committed labels that start with ``prefix``, oldest first, with the prefix removed."""
        committed_labels = (version.label for version in self._versions)
        return [
            label.removeprefix(prefix)
            for label in committed_labels
            if label.startswith(prefix)
        ]

    def start_from(
        self, rows: DataFrame, again: bool = False, label: str = "start"
    ) -> None:
        """Initialize the table from ``rows``. Set ``again`` to allow replacing the contents of an existing table."""
        if self.exists() and not again:
            raise FileExistsError(f"the table {self.path} has been started already")
        self._write(self._own_columns(rows), SNAPSHOT, label)

    def read(self, wanted: Column | str = "true") -> DataFrame:
        """Return the current rows matching ``wanted``. The predicate must also match their updates and tombstones."""
        return self._current(wanted)

    def near(self, rows: DataFrame, *shard_exprs: Column) -> DataFrame:
        """Read the shards that ``rows`` map to, using ``shard_exprs`` or, by default, the table's shard expression."""
        shard_id_col = F.explode(
            F.array(*map(_to_shard_id, shard_exprs or [self._shard]))
        )
        return self.read(
            shard_predicate(
                [
                    shard_id
                    for (shard_id,) in rows.select(shard_id_col).distinct().collect()
                ]
            )
        )

    def _current(self, wanted: Column | str) -> DataFrame:
        return self._scan(self._live()).filter(wanted).selectExpr(*self.columns)

    def _own_columns(self, rows: DataFrame) -> DataFrame:
        """Drop columns that are not in the table schema. Columns missing from ``rows`` are read back as null."""
        return rows.drop(*set(rows.columns).difference(self.columns))

    def _store(self, changes: DataFrame, label: str | None) -> DataFrame:
        version = next(
            (version for version in self._versions if version.label == label), None
        )
        version = version or self._write(changes, _CHANGES, label or "change")
        self._tidy()
        return self._added(version).selectExpr(*self.columns)

    def _added(self, version: Version) -> DataFrame:
        return self._scan([version]).filter("_removed IS NULL")

    def _tidy(self) -> None:
        if len(self._live()) > COMPACT_AFTER:
            self._compact()

    def _compact(self) -> None:
        """Compact the newer half of the live versions, adding older ones while each is no larger than the total so far.

        Each row is therefore rewritten only a logarithmic number of times as the history grows.
        """
        live_versions = self._live()
        sizes = [
            get_content_summary(self.spark, version.path).byte_count
            for version in live_versions
        ]
        start_index = len(live_versions) // 2
        while start_index and sizes[start_index - 1] <= sum(sizes[start_index:]):
            start_index -= 1
        if start_index:
            self._write(
                self._clustered(self._scan(live_versions[start_index:])),
                _COMPACTED,
                str(live_versions[start_index].covers_from),
            )
        else:
            self._merge_all()

    def _merge_all(self) -> None:
        self._write(self._clustered(self.read()), SNAPSHOT, "compacted")

    def _clustered(self, rows: DataFrame) -> DataFrame:
        return (
            rows
            if self._shard is None
            else self._with_shard(rows).hint("rebalance", "_shard")
        )

    def _with_shard(self, rows: DataFrame) -> DataFrame:
        return (
            rows
            if self._shard is None
            else rows.withColumn("_shard", _to_shard_id(self._shard))
        )

    def _write(self, rows: DataFrame, kind: str, label: str) -> Version:
        self._last_number += 1
        version = Version.at(f"{self.path}/v{self._last_number:09d}_{kind}_{label}")
        if kind != _COMPACTED:
            rows = rows.withColumn("_version", F.lit(version.number).cast("bigint"))
        self._save(rows, version)
        self._versions.append(version)
        return version

    def _save(self, rows: DataFrame, version: Version) -> None:
        writer = rows.write
        if self._shard is not None:
            writer = (
                self._with_shard(rows)
                .sortWithinPartitions("_shard")
                .write.options(**PAGE_OPTIONS)
            )
        writer.options(**WRITE_OPTIONS).parquet(version.path)

    def _live(self) -> list[Version]:
        """Return the versions not superseded by a later snapshot or compaction, oldest first."""
        live_versions = []
        for version in reversed(self._versions):
            if not live_versions or version.number < live_versions[-1].covers_from:
                live_versions.append(version)
        return live_versions[::-1]

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        if not versions:
            return create_small_df(self.spark, [], self._schema)
        return self.spark.read.schema(self._schema).parquet(
            *(version.path for version in versions)
        )


def collect_shard_ids(shard: Column, wanted: Column | None = None) -> Column:
    """Return an aggregate that collects distinct shard IDs, optionally only from rows matching ``wanted``."""
    return F.collect_set(
        _to_shard_id(shard) if wanted is None else F.when(wanted, _to_shard_id(shard))
    )


def shard_predicate(shard_ids: Collection[int]) -> str:
    """Build a SQL predicate for ``read`` that selects the given shards."""
    return (
        f"_shard IN ({', '.join(map(str, sorted(shard_ids)))}) OR _shard IS NULL"
        if shard_ids
        else "false"
    )


def materialize_sharded(rows: DataFrame, shard: Column) -> tuple[DataFrame, str]:
    """Materialize a batch and return it with its shard predicate. Unlike ``near``, this needs no extra Spark job."""
    materialized_df, shard_ids = materialize_with_metric(rows, collect_shard_ids(shard))
    return materialized_df, shard_predicate(shard_ids)


def _to_shard_id(shard: Column) -> Column:
    return F.coalesce(F.pmod(shard, F.lit(_NUM_SHARDS)), F.lit(-1)).cast("int")


class AppendTable(VersionedTable):
    """An append-only table."""

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append rows and return a DataFrame that reads them back. The write is skipped if ``label`` is already committed."""
        return self._store(self._own_columns(rows), label)


class KeyedTable(VersionedTable):
    """A table with upsert semantics: new rows replace all earlier rows with the same key, compared null-safely.

    If no change has a null key, disable ``null_keys`` so that downstream joins on the key can reuse the read's
    shuffle. A read of one shard must also include any shards that hold updates or tombstones for its rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        shard: Column | None = None,
        null_keys: bool = True,
    ):
        super().__init__(spark, path, schema, shard)
        self.key = list(key)
        self._null_keys = null_keys

    def _current(self, wanted: Column | str) -> DataFrame:
        rows = self._scan(
            [version for version in self._live() if version.kind == SNAPSHOT]
        ).filter(wanted)
        delta_versions = [
            version for version in self._live() if version.kind != SNAPSHOT
        ]
        if delta_versions:
            changes = self._scan(delta_versions).filter(wanted)
            if self._null_keys:
                unchanged_rows = null_safe_join(rows, changes, self.key, "left_anti")
            else:
                unchanged_rows = rows.join(changes, self.key, "left_anti")
            if len(delta_versions) > 1 or delta_versions[0].kind == _COMPACTED:
                latest_version = F.max("_version").over(Window.partitionBy(*self.key))
                changes = (
                    changes.withColumn("_newest", latest_version)
                    .filter("_version = _newest")
                    .drop("_newest")
                )
            rows = unchanged_rows.unionByName(changes.filter("_removed IS NULL"))
        return rows.selectExpr(*self.columns)

    def upsert(
        self,
        rows: DataFrame,
        label: str | None = None,
        removed: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert rows by key and return a DataFrame that reads them back.

        Existing rows with a key in ``removed`` are deleted even if ``rows`` has no replacement for them. The
        write is skipped if ``label`` is already committed.
        """
        changes = self._own_columns(rows)
        if removed is not None:
            changes = union_by_name(
                changes, removed.selectExpr(*self.key, "true AS _removed")
            )
        return self._store(changes, label)
