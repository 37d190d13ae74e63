WITH ${latest_purchases}
SELECT purchase_status, release_date IS NOT NULL AS is_paid, count(*) AS purchase_count,
       sum(purchase_total_value) AS total_value,
       CASE WHEN purchase_status IN ('APROVADA', 'REEMBOLSADA') THEN is_paid
            WHEN purchase_status IN ('INICIADA', 'CANCELADA') THEN NOT is_paid END AS consistent
FROM latest_purchases GROUP BY purchase_status, is_paid
