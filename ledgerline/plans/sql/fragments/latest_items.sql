latest_items AS (
    SELECT * FROM product_item
    QUALIFY row_number() OVER (
        PARTITION BY prod_item_id, prod_item_partition ORDER BY ${newest_item_first}) = 1
)
