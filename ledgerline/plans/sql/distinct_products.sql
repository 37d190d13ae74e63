SELECT count(DISTINCT product_id) AS product_count FROM product_item
