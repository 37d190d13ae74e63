WITH contents(table_name, entity_id, entity_partition, transaction_datetime, content) AS (
    SELECT 'purchase', purchase_id, NULL, transaction_datetime,
           json_array(purchase_partition, buyer_id, prod_item_id, prod_item_partition, order_date,
                      release_date, producer_id, purchase_total_value::VARCHAR, purchase_status)
    FROM purchase
    UNION ALL
    SELECT 'product_item', prod_item_id, prod_item_partition, transaction_datetime,
           json_array(product_id, item_quantity, purchase_value::VARCHAR)
    FROM product_item
    UNION ALL
    SELECT 'purchase_extra_info', purchase_id, purchase_partition, transaction_datetime,
           json_array(subsidiary)
    FROM purchase_extra_info
)
SELECT * EXCLUDE (content), count(DISTINCT content) AS variant_count, count(*) AS row_count
FROM contents
GROUP BY ALL HAVING variant_count > 1
