"""DuckDB SQL equivalents of the final tables produced by ``aggregates``, excluding those that need XML parsing."""

from tallyweek.operators.exports_sql import EXPORTED_EVENTS
from tallyweek.operators.facts_sql import FACTS

WEEKLY_METRICS_SQL = f"{FACTS} SELECT * FROM activity"

REPUTATION_TOTALS_SQL = f"""
SELECT user_id, count(*) AS event_count, coalesce(sum(rep_delta), 0)::BIGINT AS delta_total,
       max(event_time) AS last_event_at,
       last(rep_text ORDER BY event_time, line_id) FILTER (event_time IS NOT NULL) AS last_rep_text
FROM {EXPORTED_EVENTS} GROUP BY user_id
"""

FETCH_HEALTH_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(back) AS window_start, count(*) AS attempt_count,
       count(*) FILTER (status < 400 OR status = 404) AS accepted_count,
       count(*) FILTER (status = 429) AS throttled_count,
       count(*) FILTER (status IS NULL) AS transport_failures,
       count(*) FILTER (status >= 400 AND status NOT IN (404, 429)) AS other_errors
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM (SELECT DISTINCT * FROM crawl_responses)) GROUP BY ALL
"""
