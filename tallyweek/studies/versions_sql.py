"""DuckDB SQL equivalent of the ``versions`` module."""

from tallyweek.operators.facts_sql import FACTS

VOTES_BY_VERSION_SQL = f"""{FACTS},
versions AS (
    SELECT post_id, (row_number() OVER in_order)::INT AS version_no, first(user_id ORDER BY history_id) AS editor_id,
           created_at AS valid_from, lead(created_at) OVER in_order AS valid_to
    FROM history_facts WHERE history_type_id BETWEEN 1 AND 6 AND post_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY post_id, created_at WINDOW in_order AS (PARTITION BY post_id ORDER BY created_at))
SELECT v.*, count(*) FILTER (rep_text = 'upvote') AS up_votes, count(*) FILTER (rep_text = 'downvote') AS down_votes
FROM versions v LEFT JOIN event_facts e
    ON e.post_id = v.post_id AND event_time >= valid_from AND event_time < coalesce(valid_to, 'infinity')
GROUP BY ALL
"""
