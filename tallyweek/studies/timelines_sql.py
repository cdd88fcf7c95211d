"""DuckDB SQL equivalent of the query in ``timelines``."""

from tallyweek.operators.facts_sql import FACTS

USER_TIMELINES_SQL = f"""{FACTS},
items AS (
    SELECT user_id, created_at AS item_time, post_type_id AS kind_no, post_id
    FROM post_facts WHERE post_type_id IN (1, 2)
    UNION ALL BY NAME
    SELECT user_id, created_at AS item_time, 3 AS kind_no, post_id
    FROM history_facts WHERE history_type_id IN (4, 5, 6)
    UNION ALL BY NAME
    SELECT user_id, event_time AS item_time, 4 AS kind_no, post_id, rep_text, rep_delta FROM event_facts),
numbered AS (
    SELECT *, if(kind_no < 4, item_time, NULL) AS action_at,
           row_number() OVER (PARTITION BY user_id ORDER BY item_time, kind_no, post_id NULLS FIRST,
                              rep_text NULLS FIRST, rep_delta NULLS FIRST) AS item_no
    FROM items WHERE item_time IS NOT NULL AND user_id IN (SELECT user_id FROM established))
SELECT user_id, item_no, item_time, ['question', 'answer', 'edit', 'reputation'][kind_no] AS item_kind,
       post_id, rep_text, rep_delta,
       max(action_at) OVER (PARTITION BY user_id ORDER BY item_no
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_action_at,
       min(action_at) OVER (PARTITION BY user_id ORDER BY item_no
                            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_action_at
FROM numbered
"""
