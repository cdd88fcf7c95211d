"""Read raw inputs as numbered lines of text.

A directory holds each input either as the original text files or as a Parquet table of their lines.
Files may be compressed with any codec that Spark supports; uncompressed and bzip2 files are splittable.
"""

import re
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweek.operators.frames import create_small_df, union_by_name
from tallyweek.runtime.files import is_file, glob_paths, get_size_bytes
from tallyweek.runtime.scratch import materialize
from tallyweek.runtime.stages import fingerprint
from tallyweek.sources.tables import SCHEMAS, SiteData

_EXPORT_FILE = r"Reps-(\d+)\.json"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file as (line_id, line_text). Ids increase in file order, with gaps between splits."""
    return _with_line_id(_read_text(spark, path))


def read_dump_lines(
    spark: SparkSession, source: str, table: str | None = None
) -> DataFrame:
    """The lines of one dump table or of all, from a folder with ``dump_lines.parquet`` or files such as ``Users.xml``.

    For one table, ``source`` may also be its own file under any name, or a Parquet table of lines.
    """
    data = SiteData(spark, source)
    if data.has("dump_lines"):
        lines = data.table("dump_lines")
    elif source.endswith(".parquet"):
        lines = spark.read.schema(SCHEMAS["dump_lines"]).parquet(source)
    else:
        return read_labelled(spark, dump_files(spark, source, table), "dump_table")
    return lines if table is None else lines.filter(F.col("dump_table") == table)


def materialize_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all dump lines with stable ids for repeated reads. Rescanning a file may change its splits and ids."""
    lines = read_dump_lines(spark, data_dir)
    return lines if SiteData(spark, data_dir).has("dump_lines") else materialize(lines)


def read_export_lines(
    spark: SparkSession, data_dir: str, without: Collection[int] = ()
) -> DataFrame:
    """The lines of numbered event exports: ``rep_json_lines.parquet``, or files such as ``Reps-1.json``."""
    data = SiteData(spark, data_dir)
    if data.has("rep_json_lines"):
        return data.table("rep_json_lines").filter(~F.col("export_no").isin(*without))
    files = {
        export_no: path
        for export_no, path in export_files(spark, data_dir).items()
        if export_no not in without
    }
    return (
        read_labelled(spark, files, "export_no")
        if files
        else create_small_df(spark, [], SCHEMAS["rep_json_lines"])
    )


def read_start_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user ids to crawl, one per line, from ``start_lines.parquet`` or ``user_ids.txt``."""
    data = SiteData(spark, data_dir)
    if data.has("start_lines"):
        return data.table("start_lines")
    return read_lines(spark, f"{data_dir}/user_ids.txt")


def start_input_bytes(spark: SparkSession, data_dir: str) -> int:
    """Return the size in bytes of the input to ``read_start_lines``."""
    return SiteData(spark, data_dir).byte_count("start_lines") or get_size_bytes(
        spark, f"{data_dir}/user_ids.txt"
    )


def dump_fingerprint(spark: SparkSession, source: str, table: str) -> str:
    """Return a fingerprint of the input to ``read_dump_lines``."""
    data = SiteData(spark, source)
    if data.has("dump_lines"):
        return data.fingerprint("dump_lines")
    return fingerprint(
        spark,
        (
            source
            if source.endswith(".parquet")
            else dump_files(spark, source, table)[table]
        ),
    )


def export_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Return a fingerprint of the input to ``read_export_lines``."""
    data = SiteData(spark, data_dir)
    if data.has("rep_json_lines"):
        return data.fingerprint("rep_json_lines")
    return fingerprint(spark, *export_files(spark, data_dir).values())


def fingerprints_by_export(spark: SparkSession, data_dir: str) -> dict[int, str]:
    """Map each export number to a hex fingerprint of the files containing its lines. The line text is not read."""
    data = SiteData(spark, data_dir)
    if data.has("rep_json_lines"):
        df = data.table("rep_json_lines")
        export_no = F.col("export_no")
    else:
        df = spark.read.load(
            list(export_files(spark, data_dir).values()),
            "binaryFile",
            recursiveFileLookup=True,
        )
        export_no = (
            F.regexp_extract("path", f".*/{_EXPORT_FILE}", 1)
            .cast("int")
            .alias("export_no")
        )
    digest = F.xxhash64(
        *(f"_metadata.file_{name}" for name in ("path", "size", "modification_time"))
    ).alias("file")
    return dict(
        df.select(export_no, digest)
        .distinct()
        .groupBy("export_no")
        .agg(F.hex(F.bit_xor("file")))
        .collect()
    )


def start_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of the input to ``read_start_lines`` in the directory ``path``."""
    data = SiteData(spark, path)
    return (
        data.fingerprint("start_lines")
        if data.has("start_lines")
        else fingerprint(spark, f"{path}/user_ids.txt")
    )


def dump_files(
    spark: SparkSession, source: str, table: str | None = None
) -> dict[str, str]:
    """Map each dump table, or only ``table`` if given, to its XML file path."""
    if table is not None and is_file(spark, source):
        return {table: source}
    table_pattern = r"\w+" if table is None else re.escape(table)
    return _find_matching_files(spark, source, rf"({table_pattern})\.xml", str)


def export_files(spark: SparkSession, data_dir: str) -> dict[int, str]:
    """Map each export number to its file path, ordered by export number."""
    return _find_matching_files(spark, data_dir, _EXPORT_FILE, int)


def read_labelled(
    spark: SparkSession, files: Mapping[str | int, str], label_col: str
) -> DataFrame:
    """Read files as lines, with each file's key in ``label_col``. Line ids are unique and increase across files."""
    return _with_line_id(
        union_by_name(
            *(
                _read_text(spark, path).select(F.lit(key).alias(label_col), "*")
                for key, path in files.items()
            )
        )
    )


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n").selectExpr(
        "make_valid_utf8(value) AS line_text"
    )


def _with_line_id(lines: DataFrame) -> DataFrame:
    return lines.selectExpr("monotonically_increasing_id() AS line_id", "*")


def _find_matching_files(
    spark: SparkSession, data_dir: str, name_pattern: str, key_type: type
) -> dict:
    """Return the files whose name matches ``name_pattern``, keyed and sorted by its first capture group."""
    files = {}
    for path in glob_paths(spark, f"{data_dir}/*"):
        match = re.search(
            rf"/{name_pattern}(\.(bz2|gz|zst|lz4|snappy|deflate))?$", path
        )
        if (
            match
            and (existing_path := files.setdefault(key_type(match[1]), path)) != path
        ):
            raise ValueError(
                f"{existing_path} and {path} are two forms of one delivery; keep only one in the folder"
            )
    if not files:
        raise FileNotFoundError(
            f"{data_dir} holds no table of lines and no file named like {name_pattern}"
        )
    return dict(sorted(files.items()))
