"""DuckDB SQL equivalents of the jobs in ``updates`` that need no XML parsing."""

from tallyweek.operators.exports_sql import EXPORTED_EVENTS
from tallyweek.operators.facts_sql import FACTS

REFRESHED_WEEKLY_REPUTATION_SQL = f"""{FACTS}
SELECT user_id, week_id, post_type_id, rep_text, count(*) AS event_count, sum(rep_delta)::BIGINT AS delta_sum,
       max(export_no) AS last_export
FROM (SELECT * FROM event_facts UNION ALL BY NAME SELECT * FROM {EXPORTED_EVENTS})
SEMI JOIN established USING (user_id) GROUP BY ALL
"""
