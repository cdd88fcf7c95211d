"""DuckDB SQL equivalents of the tables that the ``purge`` job writes and returns."""

from tallyweek.operators.closures import USER_COLUMNS

CLOSED_ACCOUNTS_SQL = """
SELECT account AS user_id
FROM (SELECT *, TRY_CAST(split_part(url, '/', 5) AS BIGINT) AS account FROM crawl_responses)
WHERE account > 0 AND url = 'https://qa.example/users/' || account || '/?tab=reputation'
  AND (status < 400 OR status = 404)
GROUP BY account HAVING first(status ORDER BY fetched_at DESC, status) = 404
"""

_DROP_ROWS_SQL = "SELECT * FROM {name} ANTI JOIN closed USING (user_id)"
_NULLIFY_USER_SQL = (
    "SELECT * REPLACE (if({user} IN (FROM closed), NULL, {user}) AS {user}) FROM {name}"
)
_DROP_PAGES_SQL = """SELECT * FROM {name}
    ANTI JOIN closed ON starts_with(url, 'https://qa.example/ajax/users/' || closed.user_id || '/')"""

_PURGE_RULES = {
    "site_users": _DROP_ROWS_SQL,
    "site_posts": _NULLIFY_USER_SQL,
    "site_votes": _NULLIFY_USER_SQL,
    "post_history": _NULLIFY_USER_SQL,
    "rep_events": _DROP_ROWS_SQL,
    "crawl_urls": _DROP_PAGES_SQL,
    "crawl_responses": _DROP_PAGES_SQL,
}

PURGED_TABLES_SQL = {
    name: f"WITH closed AS ({CLOSED_ACCOUNTS_SQL}) {rule.format(name=name, user=USER_COLUMNS[name])}"
    for name, rule in _PURGE_RULES.items()
}

_BEFORE_AFTER_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {user_col} AS user_id, {is_after} AS is_after FROM {relation}"
    for name, user_col in USER_COLUMNS.items()
    for relation, is_after in (
        (name, "false"),
        (f"({PURGED_TABLES_SQL[name]})", "true"),
    )
)

PURGE_COUNTS_SQL = f"""
SELECT table_name, user_id, coalesce(user_id IN ({CLOSED_ACCOUNTS_SQL}), false) AS is_closed,
       count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after
FROM ({_BEFORE_AFTER_SQL}) GROUP BY table_name, user_id
"""
