WITH sums AS (
    SELECT release_date AS gmv_date, subsidiary,
           coalesce(sum(purchase_total_value) FILTER (${in_force_at_quarter_close}), 0) AS gmv_then,
           coalesce(sum(purchase_total_value) FILTER (is_current), 0) AS gmv_now
    FROM gmv_hist WHERE release_date <= DATE '2023-03-31'
    GROUP BY ALL
)
SELECT *, gmv_now - gmv_then AS difference FROM sums WHERE gmv_now != gmv_then
