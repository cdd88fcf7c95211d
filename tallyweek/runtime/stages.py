"""Resumable job stages. A rerun skips completed stages unless their inputs or settings have changed."""

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyweek.runtime.files import Result, exists, read_text, write_text

log = logging.getLogger(__name__)


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash file metadata to detect added, removed or rewritten data files in ``paths``. Contents are not read."""
    existing_paths = [path for path in paths if exists(spark, path)]
    if not existing_paths:
        return "absent"
    return _fingerprint_files(
        spark.read.load(existing_paths, "binaryFile", recursiveFileLookup=True)
    )


def _fingerprint_files(files: DataFrame) -> str:
    count, digest = files.selectExpr(
        "count(1)", "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()
    return f"{count}-{digest}"


def is_stage_started(spark: SparkSession, out_dir: str, stage: str) -> bool:
    return exists(spark, _marker(out_dir, stage))


def run_once(
    spark: SparkSession,
    out_dir: str,
    stage: str,
    action: Callable[[], Result],
    basis: object,
    state: Callable[[], object] | None = None,
) -> Result | None:
    """Run a stage, or skip it and return None if it already completed in ``out_dir`` with the same ``basis``.

    ``basis`` is a JSON-serializable value of the settings and input fingerprints, including those of upstream stages.
    ``state`` describes outputs that other jobs may also modify; the stage reruns if it has changed since completion.
    """

    def serialize_marker() -> str:
        return json.dumps(
            {"basis": basis, "state": state and state()}, sort_keys=True, default=str
        )

    marker_path = _marker(out_dir, stage)
    if exists(spark, marker_path):
        if read_text(spark, marker_path) == serialize_marker():
            log.info("skipping finished stage %s", stage)
            return None
        # Invalidate the marker before the outputs change, so an interrupted run is not treated as complete.
        write_text(spark, marker_path, "")
    result = action()
    write_text(spark, marker_path, serialize_marker())
    return result


class Bookmark:
    """A high-water mark on file modification time, for incrementally reading the files under the given paths.

    Create it before opening the files, and do not read any file modified after ``until``.
    """

    def __init__(self, spark: SparkSession, out_dir: str, name: str, *paths: str):
        self._spark = spark
        self._marker = _marker(out_dir, name)
        files = spark.read.load(
            [path for path in paths if exists(spark, path)],
            "binaryFile",
            recursiveFileLookup=True,
        )
        self._files = files.selectExpr("*", "unix_micros(modificationTime) AS arrived")
        (self.until,) = self._files.selectExpr("coalesce(max(arrived), 0)").first()

    def take(self, state: object) -> int | None:
        """Clear the saved bookmark and return its high-water mark, or None if a full reload is required.

        A full reload is required if the last run was interrupted or saved a different ``state``, or if the files up
        to the high-water mark have changed: one was rewritten, removed or added with an old modification time.
        """
        if not (
            saved := exists(self._spark, self._marker)
            and read_text(self._spark, self._marker)
        ):
            return None
        write_text(self._spark, self._marker, "")
        high_water_mark = int(saved.partition(" ")[0])
        return (
            high_water_mark if saved == self._record(high_water_mark, state) else None
        )

    def place(self, state: object) -> None:
        """Record that all files up to ``until`` have been processed, along with the job's resulting ``state``."""
        write_text(self._spark, self._marker, self._record(self.until, state))

    def _record(self, high_water_mark: int, state: object) -> str:
        return f"{high_water_mark} {_fingerprint_files(self._files.filter(f'arrived <= {high_water_mark}'))} {state}\n"


def pin_setting(spark: SparkSession, directory: str, name: str, value: object) -> None:
    """Persist a setting that the data in ``directory`` depends on. Raise ValueError if the saved value differs."""
    path = f"{directory}/_settings/{name}"
    if not (saved := exists(spark, path) and read_text(spark, path)):
        write_text(spark, path, str(value))
    elif saved != str(value):
        raise ValueError(
            f"{directory} was built with {name} {saved}; use a new folder for {value}"
        )


def _marker(out_dir: str, stage: str) -> str:
    return f"{out_dir}/_finished/{stage}"
