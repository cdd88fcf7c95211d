"""DuckDB SQL equivalents of selected ``queries``, run against views named after the input tables."""

URL_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT rowid, page_id, path, query,
           translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM (SELECT row_number() OVER () AS rowid, page_id,
                 unnest(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)([^#]*)', ['host', 'path', 'query']))
          FROM pages)),
sites(action, site, prefix) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
           ('allow', 'org', '/fr/')),
patterns(name, expression) AS (
    VALUES ('|ads.', '^ads\.'), ('/ads/', '/ads/'), ('/adserver/', '/adserver/'), ('.exe|', '\.exe$'),
           ('/wp-login.php^', '/wp-login\.php([^[:alnum:]]|$)'), ('/checkout^', '/checkout([^[:alnum:]]|$)'),
           ('/comments/*/feed^', '(?s)/comments/.*/feed([^[:alnum:]]|$)'))
SELECT page_id, host, path, arg_max(site || prefix, length(site || prefix)) AS rule,
       coalesce(arg_max(action, length(site || prefix)), if(count(name) > 0, 'block', 'allow')) AS verdict,
       if(rule IS NULL, first(name ORDER BY length(name) DESC, name), NULL) AS pattern
FROM parts
LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
LEFT JOIN patterns ON regexp_matches(host || path || query, expression)
GROUP BY rowid, page_id, host, path
"""

# A WARC block consists of an 87-byte HTTP header, 4096-byte chunks with their chunk-size lines, and a 5-byte terminator.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages),
ranked AS (
    SELECT *, payload_bytes >= 1000 AND row_number() OVER equal > 1 AS is_revisit, first(page_id) OVER equal AS largest,
           payload_bytes % 4096 AS tail,
           92 + payload_bytes + 8 * (payload_bytes // 4096) + if(tail > 0, length(hex(tail)) + 4, 0) AS block_bytes
    FROM payloads WINDOW equal AS (PARTITION BY payload_digest ORDER BY page_id DESC NULLS LAST))
SELECT page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, largest, NULL) AS refers_to, if(is_revisit, 1, ceil(block_bytes / 16384))::INT AS segments,
       NULL::VARCHAR AS problem
FROM ranked
"""
