WITH ${rules},
${table_rows},
part_rows AS (
    SELECT *, CAST(cells ->> 'transaction_date' AS DATE) AS part
    FROM table_rows WHERE table_name != 'gmv_hist'
),
parts AS (SELECT DISTINCT table_name, part FROM part_rows),
${outcomes}
SELECT rule_id, part AS transaction_date, table_name, checked_count, unexpected_count, success
FROM outcomes
