WITH ${purchase_lines},
${rules},
parts AS (SELECT DISTINCT 'purchase' AS table_name, file_name AS part FROM purchase_csv),
part_rows AS (
    SELECT 'purchase' AS table_name, file_name AS part, to_json(t) AS cells
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM purchase_lines WHERE well_formed) t
),
${outcomes},
failures AS (
    SELECT part, list(rule_id ORDER BY rule_id) AS failed FROM outcomes WHERE NOT success
    GROUP BY ALL
),
line_counts AS (
    SELECT file_name AS part, count(*) FILTER (well_formed) AS good,
           count(*) FILTER (NOT well_formed) AS bad
    FROM purchase_lines GROUP BY ALL
)
SELECT part AS file_name, coalesce(good, 0) AS row_count, coalesce(bad, 0) AS malformed_count,
       coalesce(failed, []) AS failed_rule_ids, malformed_count = 0 AND failed IS NULL AS accepted
FROM parts LEFT JOIN line_counts USING (part) LEFT JOIN failures USING (part)
