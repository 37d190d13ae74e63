-- The daily report on the purchases in `counted`.
SELECT release_date AS gmv_date, subsidiary, sum(purchase_total_value) AS gmv,
       count(DISTINCT purchase_id) AS qty_purchases
FROM counted WHERE release_date IS NOT NULL
GROUP BY ALL
