"""Tests for converting, loading and validating dumps and event exports."""

import bz2
import json
from collections import Counter, defaultdict

import pytest

from tallyweek.operators.dump import split_by_validity
from tallyweek.plans import dumps
from tallyweek.sources.lines import read_dump_lines, read_lines
from tests import brute_force as brute
from tests.support import (
    assert_rows_equal,
    read_output_lines,
    get_executed_plan,
    read_report,
    collect_rows,
)

# Synthetic dump with a deliberately malformed line.
USERS_XML = """\ufeff<?xml version="1.0" encoding="utf-8"?>
<users>
  <row Id="-1" Reputation="1" DisplayName="a &amp; b" AboutMe="&lt;p&gt;hi" />
  <row Id="2" Reputation="1000" DisplayName="007" Big="9223372036854775808" />
  <row Id="3" DisplayName="broken
  <row Id="4" DisplayName=" Zoë " Big="5" />
  <row />
</users>"""

USERS_JSON = [
    '{"Id":-1,"Reputation":1,"DisplayName":"a & b"}',
    '{"Id":2,"Reputation":1000,"DisplayName":7,"Big":"9223372036854775808"}',
    '{"Id":4,"DisplayName":" Zoë ","Big":5}',
    "{}",
]


def test_conversion_infers_value_types_and_drops_large_text_fields(spark, site):
    expected = []
    for table, dropped_field in {
        "Users": "AboutMe",
        "Posts": "Body",
        "PostHistory": "Text",
        "Votes": None,
    }.items():
        for _, fields in brute.records(site, table):
            for name in fields.keys() - {dropped_field}:
                number = brute.integer(fields[name])
                text = fields[name] if number is None else None
                expected.append(
                    (table, brute.integer(fields.get("Id")), name, number, text)
                )
    assert_rows_equal(dumps.convert_dump(spark, site.path), expected)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_converts_xml_in_place_and_overwrites_output_on_rerun(
    spark, tmp_path, line_end
):
    for table in ("Users", "Posts", "PostHistory", "Votes"):
        (tmp_path / f"{table}.xml").write_text('<row Id="99" />')
    dumps.convert_dump_table(spark, str(tmp_path), "Users")
    (tmp_path / "Users.xml").write_bytes(USERS_XML.replace("\n", line_end).encode())
    dumps.convert_dump_folder(spark, str(tmp_path))
    assert read_output_lines(tmp_path / "Users.json") == USERS_JSON
    assert read_output_lines(tmp_path / "Votes.json") == ['{"Id":99}']


def test_converts_compressed_table_with_custom_excluded_fields(
    spark, tmp_path, out_dir
):
    # The invalid byte is synthetic; neither its line nor the next one may be dropped.
    (tmp_path / "Badges.xml.bz2").write_bytes(
        bz2.compress(b'<row Id="1" Name="a\xffb" Class="3"/>\n<row Id="2"/>')
    )
    dumps.convert_dump_table(
        spark, str(tmp_path), "Badges", out_dir, without=["Class", "Absent"]
    )
    assert list(map(json.loads, read_output_lines(f"{out_dir}/Badges.json"))) == [
        {"Id": 1, "Name": "a\ufffdb"},
        {"Id": 2},
    ]


def test_missing_dump_file_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Users"):
        read_dump_lines(spark, str(tmp_path), "Users")


def test_line_ids_increase_across_file_splits(spark, tmp_path, settings):
    (tmp_path / "numbers.txt").write_text("\n".join(map(str, range(2_000))))
    settings("spark.sql.files.maxPartitionBytes", 500)
    lines_df = read_lines(spark, str(tmp_path / "numbers.txt"))
    assert lines_df.rdd.getNumPartitions() > 10
    assert [int(line.line_text) for line in sorted(collect_rows(lines_df))] == list(
        range(2_000)
    )


def test_loads_posts_with_declared_schema(spark, site, out_dir):
    records = brute.records(site, "Posts")
    expected = [
        (
            line_id,
            *brute.integers(
                fields,
                "Id PostTypeId ParentId AcceptedAnswerId OwnerUserId Score ViewCount",
            ),
            brute.time(fields.get("CreationDate")),
            fields.get("Title"),
            fields.get("Tags"),
        )
        for line_id, fields in records
    ]
    assert_rows_equal(dumps.load_posts_dump(spark, site.path, out_dir), expected)
    line_count = sum(line.dump_table == "Posts" for line in site.rows("dump_lines"))
    assert read_report(out_dir, "posts_dump") == {
        "records": len(records),
        "skipped_lines": line_count - len(records),
    }


def test_schema_inference_profiles_every_attribute(spark, site):
    expected = []
    for table in {line.dump_table for line in site.rows("dump_lines")}:
        records = brute.records(site, table)
        values_by_attribute = defaultdict(list)
        for _, fields in records:
            for name, value in fields.items():
                values_by_attribute[name].append(value)
        for name, values in values_by_attribute.items():
            int_count = sum(brute.integer(value) is not None for value in values)
            dtype = "bigint" if int_count == len(values) else "string"
            expected.append(
                (
                    table,
                    name,
                    len(values),
                    len(records) - len(values),
                    int_count,
                    dtype,
                    max(map(len, values)),
                )
            )
    assert_rows_equal(dumps.infer_dump_schema(spark, site.path), expected)


def test_table_without_declared_schema_has_one_column_per_attribute(spark, site):
    records = brute.records(site, "Votes")
    columns = [[line_id for line_id, _ in records]]
    names = sorted({name for _, fields in records for name in fields})
    for name in names:
        raw_values = [fields.get(name) for _, fields in records]
        int_values = list(map(brute.integer, raw_values))
        columns.append(
            int_values
            if int_values.count(None) == raw_values.count(None)
            else raw_values
        )
    loaded_df = dumps.load_inferred_dump(spark, site.path)
    assert [column.rstrip("_") for column in loaded_df.columns] == ["line_id", *names]
    assert_rows_equal(loaded_df, zip(*columns, strict=True))


def test_classifies_every_dump_line_as_harmless_quarantined_or_clean(
    spark, site, out_dir
):
    statuses, seen_keys = {}, set()
    for line in sorted(site.rows("dump_lines"), reverse=True):
        stripped = line.line_text.removeprefix("\ufeff").strip()
        root_tag = line.dump_table.lower()
        fields = brute.record(line.line_text)
        key = (line.dump_table, brute.integer((fields or {}).get("Id")))
        checks = {
            "harmless": stripped in ("", f"<{root_tag}>", f"</{root_tag}>")
            or stripped.startswith("<?xml"),
            "malformed": fields is None,
            "no_id": key[1] is None,
            "superseded": key in seen_keys,
        }
        statuses[line] = next(
            (status for status, applies in checks.items() if applies), "clean"
        )
        seen_keys.add(key)

    invalid_lines = {
        line: status
        for line, status in statuses.items()
        if status not in ("harmless", "clean")
    }
    assert_rows_equal(
        dumps.quarantine_dump_lines(spark, site.path, out_dir),
        [
            (line.line_id, line.dump_table, reason, line.line_text)
            for line, reason in invalid_lines.items()
        ],
    )
    valid_df = read_dump_lines(spark, f"{out_dir}/clean").select(
        "line_id", "dump_table", "line_text"
    )
    assert_rows_equal(
        valid_df, [line for line, status in statuses.items() if status == "clean"]
    )
    counts = Counter(
        (line.dump_table, "quarantined" if line in invalid_lines else statuses[line])
        for line in statuses
    )
    reported = read_report(out_dir, "dump_lines")["tables"]
    kinds = ("harmless", "quarantined", "clean")
    assert (
        Counter(
            {
                (table["dump_table"], kind): table[kind]
                for table in reported
                for kind in kinds
            }
        )
        == counts
    )


def test_split_by_validity_avoids_joining_or_shuffling_most_valid_lines(
    spark, make_site, without_broadcasts
):
    site = make_site(
        dump_lines=[
            (line_id, "Votes", f'<row Id="{line_id}"/>') for line_id in range(10_000)
        ]
    )
    errors_df = spark.range(0, 10_000, 100).selectExpr(
        "id AS line_id", "'Votes' AS dump_table", "'no_id' AS reason"
    )
    invalid_df, valid_df = split_by_validity(
        read_dump_lines(spark, site.path), errors_df
    )
    assert_rows_equal(invalid_df.select(*errors_df.columns), collect_rows(errors_df))
    assert_rows_equal(
        valid_df, [line for line in site.rows("dump_lines") if line.line_id % 100]
    )
    assert spark.read.parquet(*invalid_df.inputFiles()).count() < 400
    assert "hashpartitioning(line_id" not in get_executed_plan(valid_df)


def test_quarantine_validates_each_table_independently(spark, tmp_path):
    (tmp_path / "Users.xml").write_text('<row Id="1" Was="old"/>\n<row Id="01"/>')
    (tmp_path / "Votes.xml").write_text('<row Id="1"/>\n<row/>')
    invalid_df = dumps.quarantine_dump_lines(spark, str(tmp_path)).drop("line_id")
    assert_rows_equal(
        invalid_df,
        [
            ("Users", "superseded", '<row Id="1" Was="old"/>'),
            ("Votes", "no_id", "<row/>"),
        ],
    )


def test_non_event_export_lines_are_quarantined_unchanged(spark, site, out_dir):
    loaded_ids = {
        event.line_id
        for event in collect_rows(dumps.load_reputation_json(spark, site.path, out_dir))
    }
    invalid_lines = [
        line for line in site.rows("rep_json_lines") if line.line_id not in loaded_ids
    ]
    assert_rows_equal(
        spark.read.parquet(f"{out_dir}/quarantine/rep_json_lines.parquet"),
        invalid_lines,
    )


def test_exports_are_read_from_numbered_files(spark, tmp_path):
    (tmp_path / "Reps-1.json").write_text(
        '{"UserId": 1, "Text": "upvote", "Delta": "cell has no text"}\n'
    )
    (tmp_path / "Reps-12.json").write_text(
        'no json\n{"UserId": 2, "Text": "bonus", "Delta": " 100"}\n'
    )
    events_df = dumps.load_reputation_json(spark, str(tmp_path)).select(
        "export_no", "user_id", "rep_text", "rep_delta"
    )
    assert_rows_equal(events_df, [(1, 1, "upvote", None), (12, 2, "bonus", 100)])


def test_line_ids_increase_with_export_number(spark, tmp_path):
    for export_no in (2, 10, 1):
        (tmp_path / f"Reps-{export_no}.json").write_text(
            2 * '{"UserId": 1, "Text": "upvote"}\n'
        )
    events = sorted(collect_rows(dumps.load_reputation_json(spark, str(tmp_path))))
    assert [event.export_no for event in events] == [1, 1, 2, 2, 10, 10]
    assert len({event.line_id for event in events}) == 6


def test_table_with_plain_and_compressed_files_requires_explicit_path(
    spark, tmp_path, out_dir
):
    (tmp_path / "Posts.xml").write_text('<row Id="1" />')
    (tmp_path / "Posts.xml.bz2").write_bytes(bz2.compress(b'<row Id="2" Body="x" />'))
    with pytest.raises(ValueError, match="two forms"):
        dumps.load_posts_dump(spark, str(tmp_path))
    assert_rows_equal(
        dumps.load_posts_dump(spark, f"{tmp_path}/Posts.xml").select("post_id"), [(1,)]
    )
    dumps.convert_dump_file(
        spark, f"{tmp_path}/Posts.xml.bz2", out_dir, without=["Body"]
    )
    assert read_output_lines(out_dir) == ['{"Id":2}']


def test_wide_record_has_one_typed_column_per_attribute(spark, make_site):
    extra_attrs = {f"x{i:04}": i if i % 2 else f"v{i}" for i in range(1_500)}
    attrs_xml = " ".join(f'{name}="{value}"' for name, value in extra_attrs.items())
    site = make_site(
        dump_lines=[
            (1, "Votes", f'<row zId="1" {attrs_xml} />'),
            (2, "Votes", '<row zId="2" />'),
        ]
    )
    first, second = sorted(
        dumps.load_inferred_dump(spark, site.path).toArrow().to_pylist(),
        key=lambda row: row["zId"],
    )
    assert first == {"line_id": 1, "zId": 1} | extra_attrs
    assert second == {"line_id": 2, "zId": 2} | dict.fromkeys(extra_attrs)


def test_column_limit_moves_less_frequent_attributes_to_map_column(spark, make_site):
    site = make_site(
        dump_lines=[
            (1, "Votes", '<row zId="1" a="7" b="x" />'),
            (2, "Votes", '<row zId="2" />'),
        ]
    )
    loaded_df = dumps.load_inferred_dump(spark, site.path, own_columns=1)
    assert_rows_equal(loaded_df, [(1, 1, (("a", "7"), ("b", "x"))), (2, 2, ())])
