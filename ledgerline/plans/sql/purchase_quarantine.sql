WITH ${rules},
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM purchase),
as_text AS (
    SELECT CAST(row_no AS BIGINT) AS row_no, 'purchase' AS table_name, to_json(t) AS cells
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM numbered) t
),
broken AS (
    SELECT row_no, list(rule_id ORDER BY rule_id) AS broken_rule_ids
    FROM as_text JOIN rules USING (table_name) WHERE ${breaks_rule}
    GROUP BY ALL
)
SELECT * EXCLUDE (row_no) FROM numbered JOIN broken USING (row_no)
