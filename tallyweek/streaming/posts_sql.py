"""DuckDB reference queries for the final output of the streaming jobs in ``posts``."""

from tallyweek.operators.facts_sql import FACTS, periods_sql

QUICK_ANSWERS_SQL = f"""{FACTS}
SELECT a.post_id AS answer_id, q.post_id AS question_id, a.user_id AS answerer_id, q.user_id AS asker_id,
       a.created_at AS answered_at, {periods_sql("q.created_at", "a.created_at", 1)} AS wait_seconds
FROM post_facts a JOIN post_facts q ON q.post_id = a.parent_id
WHERE a.post_type_id = 2 AND q.post_type_id = 1
  AND a.created_at BETWEEN q.created_at AND q.created_at + INTERVAL 24 HOUR
"""

EDITING_SESSIONS_SQL = f"""{FACTS},
edits AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) + INTERVAL 30 MINUTE AS opens
    FROM history_facts WHERE history_type_id IN (4, 5, 6) AND user_id <> -1 AND created_at IS NOT NULL)
SELECT user_id, min(created_at) AS first_edit_at, max(created_at) AS last_edit_at, count(*) AS edit_count,
       count(DISTINCT post_id) AS post_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY created_at) AS session FROM edits)
GROUP BY user_id, session
"""
