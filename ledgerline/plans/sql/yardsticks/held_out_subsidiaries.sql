-- The purchases to be scored. The baseline is the producer's international share in training.
WITH ${purchases_with_subsidiary},
cases AS (
    SELECT *, CASE subsidiary WHEN 'internacional' THEN 1 WHEN 'nacional' THEN 0 END AS label,
           IF(order_date < DATE '2023-01-01', label, NULL) AS training_label
    FROM purchases_with_subsidiary
)
SELECT purchase_id, label,
       coalesce(IF(producer_id IS NULL, NULL, avg(training_label) OVER (PARTITION BY producer_id)),
                avg(training_label) OVER ()) AS baseline
FROM cases QUALIFY training_label IS NULL
