WITH ${purchases_with_subsidiary}
SELECT subsidiary, release_date AS gmv_date, coalesce(sum(purchase_total_value), 0) AS gmv
FROM purchases_with_subsidiary WHERE release_date IS NOT NULL
GROUP BY ALL
