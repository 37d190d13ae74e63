WITH ${whole_table_outcomes},
feeds(table_name) AS (VALUES ('purchase'), ('product_item'), ('purchase_extra_info')),
verdicts AS (
    SELECT table_name, count(rule_id) AS rule_count,
           coalesce(list(rule_id ORDER BY rule_id) FILTER (NOT success), []) AS failed_rule_ids
    FROM feeds LEFT JOIN outcomes USING (table_name) GROUP BY ALL
)
SELECT *, len(failed_rule_ids) = 0 AS success, bool_and(success) OVER () AS gate_open FROM verdicts
