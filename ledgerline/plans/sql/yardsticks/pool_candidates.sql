SELECT DISTINCT producer_id, product_id, prod_item_id, prod_item_partition
FROM purchase JOIN product_item USING (prod_item_id, prod_item_partition)
WHERE producer_id IS NOT NULL AND product_id IS NOT NULL
