"""DuckDB SQL equivalent of the final URL table produced by the streaming job in ``crawl``."""

from tallyweek.plans.crawl_sql import ACCEPTED, LINKS_IN_BODY

LIVE_URL_TABLE_SQL = f"""
WITH counting AS (SELECT * FROM {ACCEPTED} WHERE url NOT IN (SELECT url FROM crawl_urls WHERE downloaded)),
fetched AS (
    SELECT url, if(contains(url, '/ajax/'), first(body ORDER BY fetched_at, status, body), '') AS page
    FROM counting GROUP BY url),
listed AS (
    SELECT * FROM crawl_urls
    UNION ALL
    SELECT url, min(user_id), false, NULL
    FROM (SELECT url, user_id FROM counting UNION ALL SELECT unnest({LINKS_IN_BODY}), user_id FROM counting)
    ANTI JOIN crawl_urls USING (url) GROUP BY url)
SELECT url, user_id, downloaded OR page IS NOT NULL AS downloaded, coalesce(page, content) AS content
FROM listed LEFT JOIN fetched USING (url)
"""
