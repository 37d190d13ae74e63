WITH ${latest_items},
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY product_id ORDER BY prod_item_id, prod_item_partition NULLS FIRST) AS place
    FROM latest_items
)
SELECT product_id, (place - 1) // 1000 + 1 AS page_no, count(*) AS item_count,
       list(struct_pack(prod_item_id, prod_item_partition) ORDER BY place) AS item_keys
FROM numbered GROUP BY ALL
