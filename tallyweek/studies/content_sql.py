"""DuckDB reference queries for ``content``."""

from tallyweek.operators.facts_sql import FACTS, periods_sql

_QUESTION_TAGS_CTE = """question_tags AS (
    SELECT DISTINCT post_id, unnest(regexp_extract_all(tags, '<([^<>]+)>', 1)) AS tag
    FROM site_posts WHERE post_type_id = 1)"""

QUESTION_OUTCOMES_SQL = f"""{FACTS},
replies AS (SELECT * FROM post_facts WHERE post_type_id = 2),
firsts AS (
    SELECT * FROM replies WHERE created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parent_id ORDER BY created_at, post_id) = 1),
rulings AS (
    SELECT * FROM history_facts WHERE history_type_id IN (10, 11) AND created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY created_at DESC, history_id DESC) = 1)
SELECT q.post_id, (SELECT count(*) FROM replies a WHERE a.parent_id = q.post_id) AS answer_count,
       f.post_id AS first_answer_id, {periods_sql("q.created_at", "f.created_at", 1)} AS first_answer_seconds,
       EXISTS (FROM replies a WHERE a.parent_id = q.post_id AND a.post_id = q.accepted_answer_id) AS has_accepted,
       (SELECT count(*) FROM post_history h WHERE h.post_id = q.post_id AND history_type_id IN (4, 5, 6)) AS edit_count,
       EXISTS (FROM rulings r WHERE r.post_id = q.post_id AND history_type_id = 10) AS is_closed
FROM post_facts q LEFT JOIN firsts f ON f.parent_id = q.post_id WHERE q.post_type_id = 1
"""

WEEKLY_TAG_METRICS_SQL = f"""{FACTS}, {_QUESTION_TAGS_CTE},
post_tags AS (
    SELECT * FROM question_tags
    UNION ALL
    SELECT a.post_id, tag FROM site_posts a JOIN question_tags q ON q.post_id = a.parent_id WHERE post_type_id = 2)
SELECT tag, week_id, count(*) FILTER (post_type_id = 1) AS questions, count(*) FILTER (post_type_id = 2) AS answers,
       coalesce(sum(rep_delta), 0)::BIGINT AS repsum
FROM (SELECT post_id, week_id, post_type_id FROM post_facts
      UNION ALL BY NAME SELECT post_id, week_id, rep_delta FROM event_facts)
JOIN post_tags USING (post_id) WHERE week_id >= 0 GROUP BY ALL
"""

FREQUENT_TAG_PAIRS_SQL = f"""WITH {_QUESTION_TAGS_CTE}
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS question_count
FROM question_tags a JOIN question_tags b ON a.post_id = b.post_id AND a.tag < b.tag
GROUP BY ALL HAVING count(*) >= 0.002 * (SELECT count(*) FROM site_posts WHERE post_type_id = 1)
"""
