WITH entered AS (
    SELECT * FROM purchase WHERE purchase_status IS NOT NULL
    QUALIFY purchase_status IS DISTINCT FROM
            lag(purchase_status) OVER (PARTITION BY purchase_id ORDER BY ${oldest_purchase_first})
),
steps AS (
    SELECT purchase_status AS from_status, lead(purchase_status) OVER in_order AS to_status,
           epoch_us(lead(transaction_datetime) OVER in_order) - epoch_us(transaction_datetime)
               AS microseconds
    FROM entered
    WINDOW in_order AS (PARTITION BY purchase_id ORDER BY ${oldest_purchase_first})
)
SELECT from_status, to_status, count(*) AS transition_count,
       avg(microseconds) / 3600e6 AS mean_hours,
       (from_status, to_status) IN (
           ('INICIADA', 'APROVADA'), ('INICIADA', 'CANCELADA'), ('APROVADA', 'REEMBOLSADA')
       ) AS allowed
FROM steps WHERE to_status IS NOT NULL GROUP BY from_status, to_status
