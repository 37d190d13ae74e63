SELECT 'ITEM_UNKNOWN' AS problem, prod_item_id AS key_id, prod_item_partition AS key_partition,
       count(*) AS row_count
FROM purchase ANTI JOIN product_item USING (prod_item_id, prod_item_partition) GROUP BY ALL
UNION ALL
SELECT 'ITEM_UNSOLD', prod_item_id, prod_item_partition, count(*)
FROM product_item ANTI JOIN purchase USING (prod_item_id, prod_item_partition) GROUP BY ALL
UNION ALL
SELECT 'EXTRA_INFO_MISSING', purchase_id, purchase_partition, count(*)
FROM purchase ANTI JOIN purchase_extra_info USING (purchase_id, purchase_partition) GROUP BY ALL
UNION ALL
SELECT 'PURCHASE_UNKNOWN', purchase_id, purchase_partition, count(*)
FROM purchase_extra_info ANTI JOIN purchase USING (purchase_id, purchase_partition) GROUP BY ALL
