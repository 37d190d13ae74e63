WITH days(day) AS (VALUES (DATE '2023-03-31'), (DATE '2023-07-15')),
known AS (
    SELECT * FROM purchase JOIN days ON transaction_date <= day
    QUALIFY row_number() OVER (PARTITION BY day, purchase_id ORDER BY ${newest_purchase_first}) = 1
)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       coalesce(sum(purchase_total_value) FILTER (day = DATE '2023-03-31'), 0) AS gmv_old,
       gmv_old AS gmv_new_then,
       coalesce(sum(purchase_total_value) FILTER (day = DATE '2023-07-15'), 0) AS gmv_new_now
FROM known WHERE release_date IS NOT NULL
GROUP BY order_month
