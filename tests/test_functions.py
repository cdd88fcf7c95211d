"""Example-based and property-based tests for column functions. All input text is synthetic."""

from datetime import date, datetime, timedelta

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyweek.functions import links, markup, times, values
from tallyweek.operators.facts_sql import time_sql
from tallyweek.operators.frames import create_small_df
from tests import brute_force as brute
from tests.odd_site import MALFORMED_DUMP_LINES, INTEGER_EDGE_CASES, INVALID_TIMESTAMPS
from tests.support import collect_rows

# Each Hypothesis example is a whole column, so a few Spark jobs cover many inputs.
column_test_settings = settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def text_batch_strategy(*tokens: str):
    return st.lists(
        st.lists(st.sampled_from(tokens), max_size=8).map("".join),
        min_size=100,
        max_size=100,
    )


def evaluate_column_function(spark, column_fn, texts) -> list:
    result_df = create_small_df(
        spark, [(text,) for text in texts], "text string"
    ).select(column_fn("text"))
    return [value for (value,) in collect_rows(result_df)]


@column_test_settings
@given(
    text_batch_strategy(
        " ", "\t", "\x00", "\xa0", "+", "-", "0", "7", "8", ".", "922337203685477580"
    )
)
def test_parse_integer_matches_reference(spark, texts):
    texts = [*texts, *INTEGER_EDGE_CASES, "-9223372036854775807", "0" * 30 + "7"]
    assert evaluate_column_function(spark, values.parse_integer, texts) == list(
        map(brute.integer, texts)
    )


def read_in_sql(spark, texts) -> list:
    with duckdb.connect() as connection:
        statement = (
            f"SELECT {time_sql('text')} FROM (SELECT unnest(?::VARCHAR[]) AS text)"
        )
        return [
            value
            for (value,) in connection.execute(statement, [list(texts)]).fetchall()
        ]


def read_in_spark(spark, texts) -> list:
    return evaluate_column_function(spark, times.parse_time, texts)


parametrize_readers = pytest.mark.parametrize("read", [read_in_spark, read_in_sql])


@parametrize_readers
def test_parses_iso_timestamps_and_returns_null_for_invalid_input(spark, read):
    valid_cases = {
        "2010-03-04": datetime(2010, 3, 4),
        "2010-03-04T05": datetime(2010, 3, 4, 5),
        "2010-03-04 05:06Z": datetime(2010, 3, 4, 5, 6),
        "2010-03-04T05:06:07.089": datetime(2010, 3, 4, 5, 6, 7, 89_000),
        "2010-03-04T05:06:07,5+01": datetime(2010, 3, 4, 4, 6, 7, 500_000),
        "20100304T050607-0130": datetime(2010, 3, 4, 6, 36, 7),
        "2012-10-07 02:30:00": datetime(2012, 10, 7, 2, 30),
        "2010-W09-4": datetime(2010, 3, 4),
        "2009W537T0506-02": datetime(2010, 1, 3, 7, 6),
        "2010-063": datetime(2010, 3, 4),
        "2012366 23:59:59.999999Z": datetime(2012, 12, 31, 23, 59, 59, 999_999),
        "2010-03-04T24:00:00": datetime(2010, 3, 5),
        "2010-12-31 24:00:00.000Z": datetime(2011, 1, 1),
        "2010-W09-4T24+01:00": datetime(2010, 3, 4, 23),
        "2010-03-04T05:06.5": datetime(2010, 3, 4, 5, 6, 30),
        "20100304T0506,1Z": datetime(2010, 3, 4, 5, 6, 6),
        "2010-063T05.25-00:30": datetime(2010, 3, 4, 5, 45),
    }
    assert dict(zip(valid_cases, read(spark, valid_cases))) == valid_cases
    invalid_cases = [
        *INVALID_TIMESTAMPS,
        *(
            "2010-3-4",
            "2010-0304",
            "2010-03-04T",
            "2010-03-04T25:00:00",
            "2010-03-04\n",
            "2010-03",
            "2010-W09",
        ),
        *(
            "2010-W094",
            "2010-W09-8",
            "2010-03-04T24:00:01",
            "2010-03-04T24.5",
            "2010-03-04T05.5:06",
            "2010-063Z",
        ),
    ]
    assert set(read(spark, invalid_cases)) == {None}


@parametrize_readers
def test_parses_week_and_ordinal_dates_over_28_year_cycle(spark, read):
    days = [datetime(1999, 1, 1) + timedelta(days=offset) for offset in range(30 * 366)]
    dates_by_text = {
        day.strftime(fmt): day for day in days for fmt in ("%G-W%V-%u", "%Y-%j")
    }
    suffixes = [
        *(f"W{week:02}-{day}" for week in range(55) for day in range(9)),
        *(f"{day:03}" for day in range(368)),
    ]
    texts = [f"{year}-{suffix}" for year in range(2000, 2028) for suffix in suffixes]
    assert read(spark, texts) == list(map(dates_by_text.get, texts))


def test_weeks_start_on_sunday_at_midnight_utc(spark):
    texts = [
        "2008-07-19T23:59:59",
        "2008-07-26T23:59:59.999",
        "2008-07-27",
        "2008-08-02T23:59:59.999",
        "2008-08-03",
    ]
    assert evaluate_column_function(
        spark, lambda text: times.week_index(times.parse_time(text)), texts
    ) == [-2, -1, 0, 0, 1]
    shifted = evaluate_column_function(
        spark,
        lambda text: times.week_index(times.parse_time(text), date(2008, 8, 3)),
        texts,
    )
    assert shifted == [-3, -2, -1, -1, 0]


def test_periods_are_rounded_down(spark):
    def elapsed_seconds(text):
        return times.periods_between(
            times.parse_time(F.lit("2010-01-02")), times.parse_time(text), times.SECOND
        )

    texts = [
        "2010-01-01T23:59:59",
        "2010-01-01T23:59:59.999",
        "2010-01-02T00:00:00.999",
        None,
    ]
    assert evaluate_column_function(spark, elapsed_seconds, texts) == [-1, -1, 0, None]


def test_parse_tags_returns_distinct_well_formed_tags(spark):
    texts = ["<a><A><a>", "<><x<y>z>", "", None]
    assert evaluate_column_function(spark, values.parse_tags, texts) == [
        ("a", "A"),
        ("y",),
        (),
        None,
    ]


@column_test_settings
@given(
    text_batch_strategy(
        *(
            "/users/7/",
            "/ajax/users/7/rep/day/1",
            "/ajax/users/7/rep/expand/1/2?postId=",
            "?sort=post",
        ),
        *(
            "?tab=reputation&sort=post&page=1",
            "?tab=reputation&sort=post&page=",
            "1",
            "\n",
            "?",
        ),
    )
)
def test_find_links_matches_reference(spark, bodies):
    actual = evaluate_column_function(
        spark, lambda body: links.find_links(body).getField("link_url"), bodies
    )
    assert actual == [tuple(brute.extract_links(body)) for body in bodies]


def test_find_links_scans_to_end_of_long_page_without_pager(spark):
    body = "/users/7/x " * 200_000 + "? /users/8/?tab=reputation&sort=post&page=2"
    actual = evaluate_column_function(
        spark, lambda text: links.find_links(text, "").getField("link_url"), [body]
    )
    assert actual == [("/users/8/?tab=reputation&sort=post&page=2",)]


@column_test_settings
@given(
    text_batch_strategy(
        ' a="',
        " b='",
        '"',
        "'",
        "x",
        "&amp;",
        "&",
        "&#10;",
        "\t",
        "<",
        "><i/></row",
        "/",
    )
)
def test_record_attributes_matches_reference(spark, fragments):
    lines = [*(f"<row{fragment}/>" for fragment in fragments), *MALFORMED_DUMP_LINES]
    actual = evaluate_column_function(spark, markup.record_attributes, lines)
    assert [
        entries if entries is None else dict(entries) for entries in actual
    ] == list(map(brute.record, lines))
