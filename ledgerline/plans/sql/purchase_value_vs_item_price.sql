WITH openings AS (
    SELECT purchase_id, prod_item_id, prod_item_partition, purchase_total_value,
           transaction_datetime AS opened_at
    FROM purchase
    QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY ${oldest_purchase_first}) = 1
)
SELECT purchase_id, purchase_total_value,
       CAST(purchase_value AS DECIMAL(38, 2)) * item_quantity AS expected_value,
       CASE WHEN purchase_total_value IS NULL OR expected_value IS NULL THEN 'UNKNOWN'
            WHEN purchase_total_value = expected_value THEN 'MATCH'
            ELSE 'MISMATCH' END AS verdict
FROM openings o
LEFT JOIN product_item i
       ON o.prod_item_id = i.prod_item_id AND o.prod_item_partition = i.prod_item_partition
      AND transaction_datetime <= opened_at
QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY ${newest_item_first}) = 1
