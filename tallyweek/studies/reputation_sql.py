"""DuckDB SQL equivalents of the queries in ``reputation``."""

from tallyweek.operators.facts_sql import FACTS, periods_sql

WEEKLY_REPUTATION_SQL = f"""{FACTS},
theirs AS (SELECT * FROM gains SEMI JOIN established USING (user_id))
SELECT *, max(running_total) OVER (PARTITION BY user_id ORDER BY week_id) AS peak_total
FROM (
    SELECT user_id, week_id, coalesce(repsum, 0) AS repsum,
           (sum(theirs.repsum) OVER (PARTITION BY user_id ORDER BY week_id))::BIGINT AS running_total
    FROM (SELECT user_id, unnest(range(min(week_id), (SELECT max(week_id) + 1 FROM theirs))) AS week_id
          FROM theirs GROUP BY user_id)
    LEFT JOIN theirs USING (user_id, week_id))
"""

MILESTONE_CROSSINGS_SQL = f"""{FACTS}
SELECT user_id, milestone::BIGINT AS milestone, event_time AS reached_at, earned::BIGINT AS total_then,
       {periods_sql("creation_time", "event_time", 86400)} AS days_since_signup
FROM (SELECT *, unnest([100, 1000, 10000]) AS milestone
      FROM (SELECT *, sum(rep_delta) OVER (PARTITION BY user_id ORDER BY event_time) AS earned
            FROM event_facts WHERE event_time IS NOT NULL))
JOIN user_facts USING (user_id)
WHERE user_id <> -1 AND earned >= milestone
QUALIFY row_number() OVER (PARTITION BY user_id, milestone ORDER BY event_time) = 1
"""

REPUTATION_BEFORE_POSTS_SQL = f"""{FACTS}
SELECT p.post_id, owner_user_id, count(event_time) AS prior_events,
       coalesce(sum(rep_delta), 0)::BIGINT AS prior_rep, max(event_time) AS last_event_at
FROM post_facts p LEFT JOIN event_facts e ON e.user_id = p.user_id AND event_time < created_at
WHERE p.user_id <> -1 AND created_at IS NOT NULL GROUP BY ALL
"""

WEEKLY_LEADERBOARD_SQL = f"""{FACTS},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY week_id ORDER BY repsum DESC, user_id) AS place
    FROM gains WHERE user_id <> -1)
SELECT p.week_id, p.place, p.user_id, p.repsum, earlier.place AS previous_place
FROM placed p LEFT JOIN placed earlier ON earlier.user_id = p.user_id AND earlier.week_id = p.week_id - 1
WHERE p.place <= 10
"""

GAIN_CONCENTRATION_SQL = f"""{FACTS},
ranked AS (
    SELECT year(event_time)::INTEGER AS event_year, sum(rep_delta) AS gain,
           row_number() OVER (PARTITION BY event_year ORDER BY gain) AS i, count(*) OVER (PARTITION BY event_year) AS n
    FROM event_facts WHERE user_id <> -1 AND event_time IS NOT NULL GROUP BY event_year, user_id HAVING gain > 0)
SELECT event_year, n AS earners, sum(gain)::BIGINT AS total_gain,
       sum((2 * i - n - 1) * gain) / (n * sum(gain)) AS gini,
       sum(gain) FILTER (i > n - ceil(n / 100)) / sum(gain) AS top_percent_share,
       (max(gain) FILTER (i = ceil(n / 2)))::BIGINT AS median_gain
FROM ranked GROUP BY event_year, n
"""

EARNINGS_BY_POST_AGE_SQL = f"""{FACTS}
SELECT *, sum(event_count) OVER (PARTITION BY post_type_id ORDER BY age_weeks)
          / sum(event_count) OVER (PARTITION BY post_type_id) AS cumulative_share
FROM (
    SELECT p.post_type_id, {periods_sql("created_at", "event_time", 604800)} AS age_weeks,
           count(*) AS event_count, count(DISTINCT post_id) AS post_count,
           coalesce(sum(rep_delta), 0)::BIGINT AS delta_total
    FROM event_facts JOIN post_facts p USING (post_id, user_id)
    WHERE p.post_type_id IN (1, 2) AND event_time >= created_at GROUP BY ALL)
"""

REPUTATION_SOURCES_SQL = f"""{FACTS}
SELECT (3 - grouping(event_year) - grouping(post_type_id) - grouping(rep_text))::INTEGER AS detail_level,
       event_year, post_type_id, rep_text, count(*) AS event_count, count(DISTINCT user_id) AS user_count,
       coalesce(sum(rep_delta) FILTER (rep_delta > 0), 0)::BIGINT AS points_gained,
       coalesce(-sum(rep_delta) FILTER (rep_delta < 0), 0)::BIGINT AS points_lost
FROM (SELECT *, year(event_time)::INTEGER AS event_year FROM event_facts)
GROUP BY ROLLUP (event_year, post_type_id, rep_text) HAVING count(*) > 0
"""

SPIKES_SQL = f"""{FACTS},
filled AS (
    SELECT user_id, week_id, coalesce(repsum, 0) AS repsum
    FROM (SELECT user_id, unnest(range((SELECT max(week_id) + 9 FROM gains))) AS week_id FROM established)
    LEFT JOIN gains USING (user_id, week_id))
SELECT user_id, week_id, repsum, avg(repsum) OVER baseline AS baseline_mean,
       avg(repsum * repsum) OVER baseline - pow(baseline_mean, 2) AS baseline_variance
FROM filled WINDOW baseline AS (PARTITION BY user_id ORDER BY week_id ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
QUALIFY week_id >= 8 AND repsum - baseline_mean >= 50 AND pow(repsum - baseline_mean, 2) > 9 * baseline_variance
"""
