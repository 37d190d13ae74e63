WITH windowed AS (
    SELECT subsidiary,
           CAST(transaction_datetime AS DATE) - CAST(unnest(range(7)) AS INTEGER) AS window_start
    FROM purchase_extra_info
)
SELECT window_start, count(*) AS row_count, count(*) - count(subsidiary) AS null_count,
       count(*) FILTER (subsidiary NOT IN ('nacional', 'internacional')) AS invalid_count,
       10 * null_count <= row_count AND 10 * invalid_count <= count(subsidiary) AS success
FROM windowed GROUP BY window_start
