WITH ${latest_purchases},
delays AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
           CAST(release_date - order_date AS INTEGER) AS delay_days,
           cume_dist() OVER (PARTITION BY order_month ORDER BY delay_days) AS share
    FROM latest_purchases WHERE order_date IS NOT NULL AND release_date IS NOT NULL
)
SELECT order_month, delay_days, count(*) AS purchase_count, max(share) AS cumulative_share
FROM delays GROUP BY ALL
