-- The purchases to be scored. The baseline takes cheaper ones as likelier to be paid. The newest
-- have no label, as their payment may still come.
WITH ${latest_purchases},
openings AS (
    SELECT * FROM purchase
    QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY ${oldest_purchase_first}) = 1
)
SELECT purchase_id, -coalesce(o.purchase_total_value, 0)::DOUBLE AS baseline,
       IF(o.order_date < DATE '2023-07-01', l.release_date IS NOT NULL, NULL)::INTEGER AS label
FROM openings o JOIN latest_purchases l USING (purchase_id)
WHERE o.purchase_status = 'INICIADA' AND o.release_date IS NULL AND year(o.order_date) >= 2023
