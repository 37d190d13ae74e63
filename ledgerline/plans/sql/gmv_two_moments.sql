WITH sums AS (
    SELECT sum(purchase_total_value) FILTER (${in_force_at_quarter_close}) AS gmv_then,
           sum(purchase_total_value) FILTER (is_current) AS gmv_now
    FROM gmv_hist
    WHERE release_date IS NOT NULL AND last_day(order_date) = DATE '2023-01-31'
)
SELECT unnest(['em 31/03/2023', 'hoje']) AS momento, unnest([gmv_then, gmv_now]) AS gmv FROM sums
