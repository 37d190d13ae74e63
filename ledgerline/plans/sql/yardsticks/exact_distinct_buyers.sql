WITH paid AS (FROM purchase WHERE release_date IS NOT NULL AND buyer_id IS NOT NULL)
SELECT 'all' AS grain, NULL AS period_start, count(DISTINCT buyer_id) AS buyer_count FROM paid
UNION ALL
SELECT 'year', date_trunc('year', release_date)::DATE, count(DISTINCT buyer_id)
FROM paid GROUP BY ALL
UNION ALL
SELECT 'month', date_trunc('month', release_date)::DATE, count(DISTINCT buyer_id)
FROM paid GROUP BY ALL
