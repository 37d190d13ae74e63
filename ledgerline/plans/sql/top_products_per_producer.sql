WITH sales AS (FROM purchase JOIN product_item USING (prod_item_id, prod_item_partition)),
${best_products}
SELECT * EXCLUDE (rank_no) FROM best_products ORDER BY producer_id NULLS LAST, rank_no
