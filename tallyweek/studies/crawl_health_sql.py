"""DuckDB reference queries for the ``crawl_health`` checks that do not require page parsing."""

from tallyweek.operators.facts_sql import periods_sql

FAILED_FETCHES_SQL = f"""
WITH attempts AS (SELECT DISTINCT *, NOT coalesce(status < 400 OR status = 404, false) AS failed FROM crawl_responses),
failing AS (
    SELECT url, count(*) AS attempt_count, count(*) FILTER (failed) AS failure_count,
           count(*) FILTER (status IS NULL) AS transport_failures,
           min(fetched_at) FILTER (failed) AS first_failed_at,
           first(status ORDER BY fetched_at DESC, status DESC NULLS LAST) FILTER (failed) AS last_failure_status
    FROM attempts GROUP BY url HAVING failure_count > 0)
SELECT *, {periods_sql("first_failed_at", "recovered_at", 1)} AS recovery_seconds
FROM (
    SELECT *, (SELECT min(fetched_at) FROM attempts a
               WHERE a.url = f.url AND NOT failed AND fetched_at >= first_failed_at) AS recovered_at
    FROM failing f)
"""
