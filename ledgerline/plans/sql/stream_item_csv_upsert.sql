WITH ${loaded_items},
events AS (
    SELECT * FROM product_item UNION ALL SELECT * EXCLUDE (line_id, file_name) FROM loaded_items
)
SELECT * FROM events
QUALIFY row_number() OVER (
    PARTITION BY prod_item_id, prod_item_partition ORDER BY ${newest_item_first}) = 1
