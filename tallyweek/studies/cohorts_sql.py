"""DuckDB reference queries for ``cohorts``."""

from tallyweek.operators.facts_sql import FACTS

COHORT_RETENTION_SQL = f"""{FACTS},
observed AS (
    SELECT *, unnest(range(date_diff('month', cohort_month, (SELECT max(created_at) FROM post_facts)) + 1)) AS later
    FROM (SELECT user_id, date_trunc('month', creation_time)::DATE AS cohort_month
          FROM user_facts WHERE user_id <> -1))
SELECT cohort_month, later::INTEGER AS months_since, count(DISTINCT o.user_id) AS cohort_size,
       count(DISTINCT p.user_id) AS active_users, active_users / cohort_size AS retention
FROM observed o LEFT JOIN post_facts p ON p.user_id = o.user_id AND date_diff('month', cohort_month, created_at) = later
GROUP BY cohort_month, later
"""

TENURE_CURVE_SQL = f"""{FACTS}
SELECT week_id - creation_week AS tenure_week, count(*) AS user_count, avg(coalesce(question, 0)) AS mean_questions,
       avg(coalesce(answer, 0)) AS mean_answers, avg(coalesce(repsum, 0)) AS mean_repsum
FROM established JOIN weeks ON creation_week BETWEEN 0 AND week_id LEFT JOIN activity USING (user_id, week_id)
GROUP BY ALL
"""

WEEKLY_SITE_TOTALS_SQL = f"""{FACTS},
happenings AS (
    SELECT creation_week AS week_id, 1 AS signup FROM user_facts WHERE user_id <> -1
    UNION ALL BY NAME
    SELECT week_id, post_type_id, user_id AS poster, min(week_id) OVER (PARTITION BY user_id) AS first_week
    FROM post_facts WHERE user_id IS DISTINCT FROM -1 AND week_id >= 0
    UNION ALL BY NAME
    SELECT week_id, rep_delta FROM event_facts WHERE user_id <> -1)
SELECT week_id, count(signup) AS signups, count(*) FILTER (post_type_id = 1) AS questions,
       count(*) FILTER (post_type_id = 2) AS answers, count(DISTINCT poster) AS active_posters,
       count(DISTINCT poster) FILTER (week_id = first_week) AS first_time_posters,
       coalesce(sum(rep_delta), 0)::BIGINT AS repsum
FROM (SELECT unnest(range(max(week_id) + 1)) AS week_id FROM happenings) LEFT JOIN happenings USING (week_id)
GROUP BY week_id
"""

POSTING_STREAKS_SQL = f"""{FACTS},
active AS (
    SELECT *, week_id - 1 - lag(week_id) OVER (PARTITION BY user_id ORDER BY week_id) AS idle
    FROM activity WHERE question + answer > 0)
SELECT user_id, min(week_id) AS first_week, max(week_id) AS last_week, sum(question + answer)::BIGINT AS post_count,
       nullif(max(idle), 0) AS idle_weeks_before
FROM (SELECT *, count(*) FILTER (idle > 0) OVER (PARTITION BY user_id ORDER BY week_id) AS run FROM active)
GROUP BY user_id, run
"""

SURVIVAL_CURVES_SQL = f"""{FACTS},
accounts AS (
    SELECT if(reputation >= 1000, 'established', 'other') AS user_group,
           last_access_week - creation_week AS lifetime_weeks,
           max(last_access_week) OVER () - last_access_week > 12 AS has_left
    FROM user_facts WHERE user_id <> -1 AND last_access_time >= creation_time)
SELECT *, product(1 - left_count / at_risk) OVER (PARTITION BY user_group ORDER BY lifetime_weeks) AS survival
FROM (
    SELECT user_group, lifetime_weeks,
           (SELECT count(*) FROM accounts b
            WHERE b.user_group = a.user_group AND b.lifetime_weeks >= a.lifetime_weeks) AS at_risk,
           count(*) FILTER (has_left) AS left_count, count(*) FILTER (NOT has_left) AS censored_count
    FROM accounts a GROUP BY user_group, lifetime_weeks)
"""
