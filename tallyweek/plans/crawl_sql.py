"""DuckDB SQL equivalents of the jobs in ``crawl`` that do not require page parsing."""

from tallyweek.operators.facts_sql import integer_sql

ACCEPTED = """(
    SELECT * REPLACE (coalesce(body, '') AS body) FROM crawl_responses WHERE status < 400 OR status = 404)"""

LINKS_IN_BODY = r"""['https://qa.example' || path FOR path IN
    regexp_extract_all(body, '/ajax/users/\d+/rep/day/\d+\?sort=post')
    || regexp_extract_all(body, '/ajax/users/\d+/rep/expand/\d+/\d+\?postId=\d+')
    || regexp_extract_all(body, '/users/\d+/[^?]*\?tab=reputation&sort=post&page=\d+')
    IF NOT ends_with(path, 'page=1')]"""

QUEUED_START_URLS_SQL = rf"""
SELECT * FROM crawl_urls
UNION ALL
SELECT DISTINCT 'https://qa.example/users/' || regexp_extract(line_text, '[+-]?\d+') || '/?tab=reputation' AS start,
       {integer_sql("line_text")} AS id, false, NULL
FROM start_lines WHERE id IS NOT NULL AND start NOT IN (SELECT url FROM crawl_urls)
"""

NEXT_URL_TABLE_SQL = f"""
WITH fetched AS (
    SELECT url, u.user_id, body FROM crawl_urls u JOIN {ACCEPTED} USING (url) WHERE NOT downloaded
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at, status, body) = 1)
SELECT * FROM crawl_urls ANTI JOIN fetched USING (url)
UNION ALL
SELECT url, user_id, true, if(contains(url, '/ajax/'), body, '') FROM fetched
UNION ALL
SELECT url, min(user_id), false, NULL
FROM (SELECT unnest({LINKS_IN_BODY}) AS url, user_id FROM fetched) ANTI JOIN crawl_urls USING (url) GROUP BY url
"""

PROGRESS_SQL = """
SELECT count(*) FILTER (NOT downloaded) AS pending_count, count(*) FILTER (downloaded) AS downloaded_count
FROM crawl_urls
"""

NEXT_BATCH_SQL = """
SELECT url, user_id, (row_number() OVER (ORDER BY user_id NULLS FIRST, url))::INTEGER AS batch_position
FROM crawl_urls WHERE NOT downloaded QUALIFY batch_position <= 10000
"""

LINK_GRAPH_SQL = f"""
SELECT url, link_url,
       CASE WHEN contains(link_url, '?tab=') THEN 'pager' WHEN contains(link_url, '?postId=') THEN 'detail'
            ELSE 'day' END AS link_kind,
       count(*) AS match_count, link_url IN (SELECT url FROM crawl_urls) AS is_known
FROM (SELECT url, unnest({LINKS_IN_BODY}) AS link_url FROM {ACCEPTED}) GROUP BY url, link_url
"""
