"""DuckDB SQL equivalents of the queries in ``series``."""

from tallyweek.operators.facts_sql import FACTS
from tallyweek.operators.weekly import METRICS

SMOOTHED_METRICS_SQL = f"""{FACTS}
SELECT user_id, week_id, avg(answer) OVER recent AS answer_mean, avg(repsum) OVER recent AS repsum_mean,
       (SELECT coalesce(sum(a.answer * pow(0.5, (p.week_id - a.week_id) / 4)), 0) FROM activity a
        WHERE a.user_id = p.user_id AND a.week_id <= p.week_id) AS answer_decayed
FROM panel p WINDOW recent AS (PARTITION BY user_id ORDER BY week_id ROWS 3 PRECEDING)
"""

LAGGED_CORRELATIONS_SQL = f"""{FACTS},
cells AS (UNPIVOT panel ON COLUMNS(* EXCLUDE (user_id, week_id)) INTO NAME metric VALUE value),
wanted AS (
    SELECT *, unnest([1, 2, 3, 4]) AS lag_weeks
    FROM (SELECT *, unnest(['question', 'answer']) AS follow_metric
          FROM (SELECT unnest({list(METRICS)}) AS lead_metric))),
measured AS (
    SELECT lead_metric, follow_metric, lag_weeks, count(*) AS pairs,
           if(min(x.value) < max(x.value) AND min(y.value) < max(y.value), corr(x.value, y.value), NULL) AS correlation
    FROM (SELECT *, week_id + lag_weeks AS later FROM wanted JOIN cells ON metric = lead_metric) x
    JOIN cells y ON y.metric = follow_metric AND y.user_id = x.user_id AND y.week_id = later GROUP BY ALL)
SELECT lead_metric, follow_metric, lag_weeks, coalesce(pairs, 0) AS pair_count, correlation
FROM wanted LEFT JOIN measured USING (lead_metric, follow_metric, lag_weeks)
"""
