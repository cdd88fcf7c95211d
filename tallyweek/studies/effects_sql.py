"""DuckDB SQL equivalents of the exact computations in ``effects``."""

from tallyweek.operators.facts_sql import FACTS

_MILESTONE_WINDOW_CTES = f"""{FACTS},
around AS (
    SELECT user_id, min(week_id) AS milestone_week, unnest(range(-12, 13))::INTEGER AS week_offset
    FROM (SELECT * FROM activity QUALIFY sum(repsum) OVER (PARTITION BY user_id ORDER BY week_id) >= 1000)
    GROUP BY user_id),
posting AS (
    SELECT m.*, unnest(['question', 'answer']) AS metric,
           unnest([coalesce(question, 0), coalesce(answer, 0)]) AS posts
    FROM around m LEFT JOIN activity a ON a.user_id = m.user_id AND week_id = milestone_week + week_offset)
"""

MILESTONE_PROFILE_SQL = f"""{_MILESTONE_WINDOW_CTES}
SELECT metric, week_offset, count(*) AS user_count, avg(posts) AS mean_value,
       stddev_samp(posts) / sqrt(count(*)) AS std_error
FROM posting WHERE milestone_week + week_offset IN (SELECT week_id FROM weeks) GROUP BY ALL
"""

# Per-user post counts that the bootstrap resamples.
POSTS_BEFORE_AND_AFTER_SQL = f"""{_MILESTONE_WINDOW_CTES}
SELECT metric, user_id, (sum(posts) FILTER (week_offset < 0))::BIGINT AS posts_before,
       (sum(posts) FILTER (week_offset > 0))::BIGINT AS posts_after
FROM posting WHERE milestone_week BETWEEN 12 AND (SELECT max(week_id) - 12 FROM post_facts) GROUP BY ALL
"""

DOWNVOTE_MATCHES_SQL = f"""{FACTS},
units AS (
    SELECT a.user_id, a.week_id, a.a_downvote > 0 AS treated, least(a.answer, 3) AS level_now,
           least(sum(if(b.week_id < a.week_id, b.answer, 0)), 5) AS level_before,
           sum(if(b.week_id > a.week_id, b.answer, 0))::BIGINT AS answers_after
    FROM activity a JOIN activity b ON b.user_id = a.user_id AND abs(b.week_id - a.week_id) <= 4
    WHERE a.answer > 0 AND a.week_id BETWEEN 4 AND (SELECT max(week_id) - 4 FROM post_facts) GROUP BY ALL)
SELECT t.user_id, t.week_id, t.answers_after, count(c.user_id) AS control_count, avg(c.answers_after) AS control_mean
FROM units t LEFT JOIN units c ON NOT c.treated AND c.week_id // 13 = t.week_id // 13
     AND c.level_now = t.level_now AND c.level_before = t.level_before
WHERE t.treated GROUP BY ALL
"""
