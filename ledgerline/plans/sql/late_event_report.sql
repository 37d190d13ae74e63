WITH events(table_name, entity_id, entity_partition, happened, transaction_date) AS (
    SELECT 'purchase', purchase_id, NULL, transaction_datetime, transaction_date FROM purchase
    UNION ALL
    SELECT 'product_item', prod_item_id, prod_item_partition, transaction_datetime, transaction_date
    FROM product_item
    UNION ALL
    SELECT 'purchase_extra_info', purchase_id, purchase_partition, transaction_datetime,
           transaction_date
    FROM purchase_extra_info
),
judged AS (
    SELECT *, transaction_date - CAST(happened AS DATE) AS delay,
           max(happened) OVER (
               PARTITION BY table_name, entity_id, entity_partition ORDER BY transaction_date
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS newest_known
    FROM events
)
SELECT table_name, transaction_date, count(*) AS row_count,
       count(*) FILTER (delay > 0) AS late_count,
       count(*) FILTER (newest_known > happened) AS superseded_count,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM judged GROUP BY ALL
