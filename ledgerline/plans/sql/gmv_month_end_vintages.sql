WITH closes AS (
    SELECT last_day(DATE '2020-07-01' + to_months(CAST(n AS INTEGER))) AS known_on
    FROM range(36) months(n)
)
SELECT known_on, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       sum(purchase_total_value) AS gmv, count(DISTINCT purchase_id) AS qty_purchases
FROM gmv_hist JOIN closes ON valid_from <= known_on AND coalesce(valid_to > known_on, true)
WHERE release_date IS NOT NULL
GROUP BY ALL
