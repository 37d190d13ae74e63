WITH ${latest_purchases},
revenue AS (
    SELECT producer_id, sum(purchase_total_value) AS total_value, count(*) AS qty_purchases
    FROM latest_purchases WHERE year(order_date) = 2021 AND release_date IS NOT NULL GROUP BY ALL
)
SELECT producer_id,
       row_number() OVER (ORDER BY total_value DESC NULLS LAST, producer_id NULLS LAST)::INTEGER
           AS rank_no,
       total_value, qty_purchases
FROM revenue ORDER BY rank_no LIMIT 50
