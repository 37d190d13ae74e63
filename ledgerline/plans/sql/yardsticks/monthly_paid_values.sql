WITH ${latest_purchases}
SELECT date_trunc('month', release_date)::DATE AS gmv_month,
       list_sort(list(purchase_total_value)) AS paid_values
FROM latest_purchases
WHERE release_date IS NOT NULL AND purchase_total_value IS NOT NULL
GROUP BY ALL
