WITH ${latest_purchases},
${latest_items},
sales AS (FROM latest_purchases JOIN latest_items USING (prod_item_id, prod_item_partition)),
${best_products}
SELECT * FROM best_products
