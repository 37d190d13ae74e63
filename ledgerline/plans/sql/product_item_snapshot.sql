SELECT * FROM product_item WHERE transaction_date <= DATE '2023-07-15'
QUALIFY row_number() OVER (
    PARTITION BY prod_item_id, prod_item_partition ORDER BY ${newest_item_first}) = 1
