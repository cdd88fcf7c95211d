"""Reusable DuckDB SQL subquery that parses events from exported JSON lines."""

from tallyweek.operators.facts_sql import integer_sql, time_sql, week_sql

EXPORTED_EVENTS = f"""(
    SELECT line_id, export_no, TRY_CAST(line ->> 'UserId' AS BIGINT) AS user_id,
           {time_sql("(line ->> 'Time')")} AS event_time, {week_sql("event_time")} AS week_id,
           line ->> 'Text' AS rep_text, {integer_sql("(line ->> 'Delta')")} AS rep_delta,
           {integer_sql("(line ->> 'PostTypeId')")} AS post_type_id,
           {integer_sql("(line ->> 'PostId')")} AS post_id
    FROM (SELECT *, TRY_CAST(line_text AS JSON) AS line FROM rep_json_lines)
    WHERE json_type(line, 'UserId') IN ('BIGINT', 'UBIGINT') AND user_id IS NOT NULL
      AND json_type(line, 'Text') = 'VARCHAR')
"""
