"""DuckDB SQL equivalents of the ``timeseries`` jobs."""

from tallyweek.operators.facts_sql import FACTS, TYPED_TABLES, panel_sql, week_sql

WEEKLY_SERIES_SQL = f"{FACTS} SELECT * FROM panel"

ELIGIBLE_USERS_SQL = f"""{FACTS}
SELECT user_id, reputation AS user_rep, creation_time, last_access_time, creation_week, last_access_week,
       row_number() OVER (ORDER BY creation_time NULLS FIRST, user_id) - 1 AS signup_position
FROM established
"""

WEEKLY_POSTS_SQL = f"""{FACTS}
SELECT user_id, week_id, post_type_id, count(*) AS post_count
FROM post_facts SEMI JOIN established USING (user_id) GROUP BY ALL
"""

WEEKLY_REPUTATION_SQL = f"""{FACTS}
SELECT user_id, week_id, post_type_id, rep_text, count(*) AS event_count, sum(rep_delta)::BIGINT AS delta_sum
FROM event_facts SEMI JOIN established USING (user_id) GROUP BY ALL
"""

WEEK_MATRICES_SQL = f"""{FACTS}
SELECT replace(metric, '_', '-') AS metric, user_id, list(value ORDER BY week_id) AS weekly_values
FROM (UNPIVOT panel ON COLUMNS(* EXCLUDE (user_id, week_id)) INTO NAME metric VALUE value) GROUP BY ALL
"""

POSTS_USERS_VOTES_SQL = f"""{FACTS}
SELECT p.post_id, p.post_type_id, p.owner_user_id, p.week_id,
       u.reputation AS owner_rep, u.creation_time AS owner_created_at,
       count(*) FILTER (vote_type_id = 2) AS up_votes,
       count(*) FILTER (vote_type_id = 3) AS down_votes,
       count(*) FILTER (vote_type_id = 1) AS accept_votes,
       count(vote_id) FILTER (vote_type_id IS NULL OR vote_type_id NOT IN (1, 2, 3)) AS other_votes,
       max(v.created_at) AS last_vote_at
FROM post_facts p LEFT JOIN user_facts u ON u.user_id = p.user_id LEFT JOIN vote_facts v ON v.post_id = p.post_id
GROUP BY ALL
"""

_VOTE_EVENTS = """
WITH rules(vote_type_id, post_type_id, rep_text, points) AS (
    VALUES (2, 1, 'upvote', 5), (2, 2, 'upvote', 10), (3, 1, 'downvote', -2), (3, 2, 'downvote', -2),
           (1, 2, 'accept', 15))
SELECT vote_id, p.post_type_id, p.user_id, post_id, rep_text, points::BIGINT AS rep_delta,
       v.created_at AS event_time
FROM vote_facts v JOIN post_facts p USING (post_id) JOIN rules USING (vote_type_id, post_type_id)
WHERE p.user_id <> -1
UNION ALL
SELECT vote_id, 1, q.user_id, q.post_id, 'accept', 2, v.created_at
FROM vote_facts v JOIN post_facts a ON a.post_id = v.post_id JOIN post_facts q ON q.post_id = a.parent_id
WHERE vote_type_id = 1 AND a.post_type_id = 2 AND q.post_type_id = 1 AND q.user_id <> -1
"""

VOTE_EVENTS_SQL = f"{FACTS} SELECT * FROM ({_VOTE_EVENTS})"

SERIES_FROM_VOTES_SQL = f"""
WITH {TYPED_TABLES},
vote_events AS (SELECT *, {week_sql("event_time")} AS week_id FROM ({_VOTE_EVENTS})),
{panel_sql("vote_events")}
SELECT * FROM panel
"""
