"""The typed views of ``facts`` and the weekly panel in DuckDB SQL, shared by the other ``*_sql`` modules.

These reference queries define a job's expected output under its default settings, favouring clarity over
scalability. They run over views named after the stored tables; the tests compare job output against them.
"""

from tallyweek.operators.weekly import METRICS


def integer_sql(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '[[:space:]]*[+-]?\d+[[:space:]]*')
        THEN nullif(TRY_CAST(regexp_extract({expr}, '[+-]?\d+') AS BIGINT), -9223372036854775808) END"""


_TIME_FIELDS = [
    "day",
    "hour",
    "minute",
    "second",
    "fraction",
    "sign",
    "zone_hour",
    "zone_minute",
]
_TIME_PATTERN = (
    r"^(\d{4}(?:-\d\d-\d\d|\d{4}|-W\d\d-\d|W\d{3}|-?\d{3}))"
    r"(?:[T ](\d\d)(?::?([0-5]\d)(?::?([0-5]\d))?)?(?:[.,](\d+))?(?:Z|([+-])(\d\d)(?::?(\d\d))?)?)?$"
)


def time_sql(expr: str) -> str:
    """Return SQL that parses an ISO 8601 timestamp. The date is valid only if it round-trips through its format."""
    date_text = "replace(t.day, '-', '')"
    date_format = f"CASE WHEN t.day LIKE '%W%' THEN '%GW%V%u' WHEN length({date_text}) = 7 THEN '%Y%j' ELSE '%Y%m%d' END"
    parse_cases = " ".join(
        f"WHEN '{fmt}' THEN if(strftime(try_strptime({date_text}, '{fmt}'), '{fmt}') = {date_text}, "
        f"try_strptime({date_text}, '{fmt}'), NULL)"
        for fmt in ("%GW%V%u", "%Y%j", "%Y%m%d")
    )
    fraction_unit = (
        "CASE WHEN t.minute = '' THEN 3600 WHEN t.second = '' THEN 60 ELSE 1 END"
    )
    seconds = f"""(3600 * ('0' || t.hour)::INT + 60 * ('0' || t.minute)::INT + ('0' || t.second)::INT
        + ('0.' || t.fraction[:9] || '0')::DECIMAL(20, 9) * {fraction_unit})"""
    utc_offset = "(t.sign || '1')::INT * (3600 * ('0' || t.zone_hour)::INT + 60 * ('0' || t.zone_minute)::INT)"
    return f"""[CASE {date_format} {parse_cases} END + to_microseconds(floor(({seconds} - {utc_offset}) * 1000000)::BIGINT)
        FOR t IN [regexp_extract({expr}, '{_TIME_PATTERN}', {_TIME_FIELDS})] IF {seconds} <= 86400][1]"""


def periods_sql(start: str, end: str, period_seconds: int) -> str:
    return f"floor((epoch_us({end}) - epoch_us({start})) / {period_seconds}e6)::BIGINT"


def week_sql(timestamp: str) -> str:
    return periods_sql("TIMESTAMP '2008-07-27'", timestamp, 604800)


TYPED_TABLES = f"""
user_facts AS (
    SELECT *, {time_sql("creation_date")} AS creation_time, {time_sql("last_access_date")} AS last_access_time,
           {week_sql("creation_time")} AS creation_week, {week_sql("last_access_time")} AS last_access_week
    FROM site_users),
established AS (SELECT * FROM user_facts WHERE user_id <> -1 AND reputation >= 1000),
post_facts AS (
    SELECT *, owner_user_id AS user_id, {time_sql("creation_date")} AS created_at,
           {week_sql("created_at")} AS week_id
    FROM site_posts),
event_facts AS (
    SELECT * REPLACE ({integer_sql("rep_delta")} AS rep_delta), {time_sql("rep_time")} AS event_time,
           {week_sql("event_time")} AS week_id
    FROM rep_events),
vote_facts AS (SELECT *, {time_sql("creation_date")} AS created_at FROM site_votes),
history_facts AS (SELECT *, {time_sql("creation_date")} AS created_at FROM post_history),
gains AS (
    SELECT user_id, week_id, coalesce(sum(rep_delta), 0)::BIGINT AS repsum
    FROM event_facts WHERE week_id >= 0 GROUP BY ALL)
"""


def panel_sql(events_table: str) -> str:
    """Return the activity, weeks and panel CTEs, built from post_facts and ``events_table``."""
    return f"""
activity AS (
    SELECT user_id, week_id,
           count(*) FILTER (is_post AND post_type_id = 1) AS question,
           count(*) FILTER (is_post AND post_type_id = 2) AS answer,
           count(*) FILTER (post_type_id = 1 AND rep_text = 'upvote') AS q_upvote,
           count(*) FILTER (post_type_id = 1 AND rep_text = 'downvote') AS q_downvote,
           count(*) FILTER (post_type_id = 2 AND rep_text = 'upvote') AS a_upvote,
           count(*) FILTER (post_type_id = 2 AND rep_text = 'downvote') AS a_downvote,
           count(*) FILTER (post_type_id = 2 AND rep_text = 'accept') AS a_accept,
           coalesce(sum(rep_delta), 0)::BIGINT AS repsum
    FROM (SELECT user_id, week_id, post_type_id, true AS is_post FROM post_facts
          UNION ALL BY NAME SELECT * FROM {events_table})
    WHERE week_id >= 0 AND user_id IN (SELECT user_id FROM established)
    GROUP BY ALL),
weeks AS (SELECT unnest(range(max(week_id) + 1)) AS week_id FROM activity),
panel AS (
    SELECT user_id, week_id, {", ".join(f"coalesce({metric}, 0) AS {metric}" for metric in METRICS)}
    FROM (SELECT user_id, unnest((SELECT list(week_id) FROM weeks)) AS week_id
          FROM established WHERE user_id IN (SELECT user_id FROM post_facts))
    LEFT JOIN activity USING (user_id, week_id))
"""


FACTS = f"WITH {TYPED_TABLES}, {panel_sql('event_facts')}"
