WITH ${latest_items}
SELECT product_id, count(*) AS item_count,
       list(struct_pack(prod_item_id, prod_item_partition)
            ORDER BY prod_item_id, prod_item_partition NULLS FIRST) AS item_keys
FROM latest_items GROUP BY ALL
