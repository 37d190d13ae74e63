WITH booking_days AS (
    SELECT DISTINCT prod_item_id, transaction_date AS valid_from FROM product_item
),
states AS (
    SELECT * FROM product_item JOIN booking_days USING (prod_item_id)
    WHERE transaction_date <= valid_from
    QUALIFY row_number() OVER (PARTITION BY prod_item_id, prod_item_partition, valid_from
                               ORDER BY ${newest_item_first}) = 1
),
changes AS (
    SELECT * EXCLUDE (transaction_datetime, transaction_date) FROM states
    QUALIFY struct_pack(product_id, item_quantity, purchase_value) IS DISTINCT FROM
            lag(struct_pack(product_id, item_quantity, purchase_value))
            OVER (PARTITION BY prod_item_id, prod_item_partition ORDER BY valid_from)
)
SELECT *,
       lead(valid_from) OVER (PARTITION BY prod_item_id, prod_item_partition ORDER BY valid_from)
           AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
