"""DuckDB reference queries for ``audits``."""

from tallyweek.operators.facts_sql import FACTS
from tallyweek.studies.audits import FOREIGN_KEYS

ORPHANED_FOREIGN_KEYS_SQL = "UNION ALL".join(
    f"""
    SELECT '{child_column}' AS child_column, {child_column} AS missing_id, count(*) AS row_count FROM {child_column.split(".")[0]}
    WHERE {child_column} IS NOT NULL AND {child_column} NOT IN (SELECT {parent_column} FROM {parent_column.split(".")[0]}) GROUP BY {child_column}
    """
    for parent_column, child_columns in FOREIGN_KEYS.items()
    for child_column in child_columns
)

INPUT_OUTCOMES_SQL = f"""{FACTS}
SELECT source, outcome, count(*) AS row_count, count(DISTINCT user_id) AS user_count
FROM (
    SELECT source, user_id,
           CASE WHEN user_id IS NULL THEN 'no_user'
                WHEN user_id = -1 THEN 'placeholder'
                WHEN user_id NOT IN (SELECT user_id FROM site_users) THEN 'unknown_user'
                WHEN user_id NOT IN (SELECT user_id FROM established) THEN 'low_reputation'
                WHEN user_id NOT IN (SELECT user_id FROM post_facts WHERE user_id IS NOT NULL) THEN 'no_posts'
                WHEN week_id IS NULL THEN 'bad_time'
                WHEN week_id < 0 THEN 'before_start'
                WHEN source = 'posts' AND coalesce(post_type_id, 0) NOT IN (1, 2) THEN 'other_type'
                ELSE 'counted' END AS outcome
    FROM (SELECT 'posts' AS source, user_id, week_id, post_type_id FROM post_facts
          UNION ALL SELECT 'events', user_id, week_id, post_type_id FROM event_facts))
GROUP BY ALL
"""

VOTE_MISMATCHES_SQL = """
SELECT post_id,
       count(*) FILTER (vote_type_id = 2) AS vote_ups,
       count(*) FILTER (rep_text = 'upvote') - count(*) FILTER (rep_text = 'unupvote') AS event_ups,
       count(*) FILTER (vote_type_id = 3) AS vote_downs,
       count(*) FILTER (rep_text = 'downvote') AS event_downs
FROM (SELECT post_id, vote_type_id FROM site_votes UNION ALL BY NAME SELECT post_id, rep_text FROM rep_events)
WHERE post_id IS NOT NULL GROUP BY post_id HAVING vote_ups <> event_ups OR vote_downs <> event_downs
"""

REPUTATION_RECONCILIATION_SQL = f"""{FACTS}
SELECT *, profile_rep - event_total AS unexplained_rep
FROM (
    SELECT user_id, count(u.user_id) > 0 AS has_profile, max(reputation) AS profile_rep,
           count(rep_text) AS event_count, count(rep_text) - count(rep_delta) AS unread_deltas,
           coalesce(sum(rep_delta), 0)::BIGINT AS event_total
    FROM site_users u FULL JOIN event_facts USING (user_id) WHERE user_id <> -1 GROUP BY user_id)
"""

USERS_WITH_MISSING_ANSWERS_SQL = f"""{FACTS}
SELECT user_id, count(*) AS vote_events, count(DISTINCT post_id) AS voted_posts,
       coalesce(sum(rep_delta), 0)::BIGINT AS delta_total,
       EXISTS (FROM site_posts WHERE owner_user_id = user_id) AS in_matrices
FROM event_facts SEMI JOIN established USING (user_id)
WHERE post_type_id = 2 AND rep_text IN ('upvote', 'downvote')
  AND NOT EXISTS (FROM site_posts p WHERE p.owner_user_id = user_id AND p.post_type_id = 2)
GROUP BY user_id
"""
