"""DuckDB SQL equivalent of the query in ``standings``."""

from tallyweek.operators.facts_sql import FACTS

STANDINGS_AT_VOTES_SQL = f"""{FACTS},
answers AS (
    SELECT post_id, parent_id AS question_id, created_at::DATE AS day
    FROM post_facts WHERE post_type_id = 2 AND parent_id IS NOT NULL AND created_at IS NOT NULL),
counted AS (
    SELECT vote_id, post_id, question_id, vote_type_id, created_at::DATE AS vote_day
    FROM vote_facts JOIN answers USING (post_id) WHERE created_at::DATE >= day),
scores AS (
    SELECT a.post_id, d.question_id, d.vote_day,
           count(*) FILTER (vote_type_id = 2) - count(*) FILTER (vote_type_id = 3) AS prior_score,
           count(*) FILTER (vote_type_id = 1) > 0 AS was_accepted
    FROM (SELECT DISTINCT question_id, vote_day FROM counted) d
    JOIN answers a ON a.question_id = d.question_id AND a.day <= d.vote_day
    LEFT JOIN counted c ON c.post_id = a.post_id AND c.vote_day < d.vote_day
    GROUP BY ALL),
ranked AS (
    SELECT post_id, vote_day, prior_score, count(*) OVER (PARTITION BY question_id, vote_day) - 1 AS rival_count,
           rank() OVER (PARTITION BY question_id, vote_day ORDER BY prior_score DESC) AS place, was_accepted
    FROM scores)
SELECT * FROM counted JOIN ranked USING (post_id, vote_day) WHERE vote_type_id IN (2, 3)
"""
