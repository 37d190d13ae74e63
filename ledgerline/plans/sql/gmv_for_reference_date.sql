WITH known AS (
    SELECT * FROM purchase WHERE transaction_date <= DATE '2023-03-31'
    QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY ${newest_purchase_first}) = 1
)
SELECT DATE '2023-03-31' AS ref_date, sum(purchase_total_value) AS gmv, count(*) AS qty_purchases
FROM known WHERE release_date IS NOT NULL
