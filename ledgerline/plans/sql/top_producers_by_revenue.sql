SELECT producer_id, sum(purchase_total_value) AS total_value
FROM purchase WHERE year(order_date) = 2021 AND release_date IS NOT NULL
GROUP BY ALL ORDER BY total_value DESC NULLS LAST, producer_id NULLS LAST LIMIT 50
