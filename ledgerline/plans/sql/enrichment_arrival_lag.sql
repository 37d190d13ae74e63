WITH ${latest_purchases},
starts AS (SELECT purchase_id, min(transaction_date) AS started FROM purchase GROUP BY ALL),
item_arrivals AS (
    SELECT prod_item_id, prod_item_partition, min(transaction_date) AS arrived
    FROM product_item GROUP BY ALL
),
subsidiary_arrivals AS (
    SELECT purchase_id, purchase_partition, min(transaction_date) AS arrived
    FROM purchase_extra_info WHERE subsidiary IS NOT NULL GROUP BY ALL
),
waits AS (
    SELECT 'product_item' AS source_table, arrived - started AS days
    FROM latest_purchases JOIN starts USING (purchase_id)
    LEFT JOIN item_arrivals USING (prod_item_id, prod_item_partition)
    UNION ALL
    SELECT 'purchase_extra_info', arrived - started
    FROM latest_purchases JOIN starts USING (purchase_id)
    LEFT JOIN subsidiary_arrivals USING (purchase_id, purchase_partition)
)
SELECT source_table, CAST(IF(days < 0, 0, days) AS INTEGER) AS lag_days, count(*) AS purchase_count
FROM waits GROUP BY ALL
