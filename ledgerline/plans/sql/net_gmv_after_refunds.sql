WITH ${purchases_with_subsidiary}
SELECT CAST(date_trunc('month', release_date) AS DATE) AS gmv_month, subsidiary,
       coalesce(sum(purchase_total_value), 0) AS gmv,
       coalesce(sum(purchase_total_value) FILTER (purchase_status = 'REEMBOLSADA'), 0)
           AS refunded_value,
       gmv - refunded_value AS net_gmv
FROM purchases_with_subsidiary WHERE release_date IS NOT NULL
GROUP BY gmv_month, subsidiary
