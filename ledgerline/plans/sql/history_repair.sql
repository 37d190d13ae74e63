WITH one_per_day AS (
    SELECT * FROM gmv_hist
    QUALIFY row_number() OVER (
        PARTITION BY purchase_id, valid_from
        ORDER BY coalesce(valid_to > valid_from, true) DESC, transaction_datetime DESC,
                 purchase_partition DESC NULLS LAST, buyer_id DESC NULLS LAST,
                 producer_id DESC NULLS LAST, product_id DESC NULLS LAST,
                 subsidiary DESC NULLS LAST, purchase_status DESC NULLS LAST,
                 order_date DESC NULLS LAST, release_date DESC NULLS LAST,
                 purchase_total_value DESC NULLS LAST, item_quantity DESC NULLS LAST,
                 purchase_value DESC NULLS LAST, row_hash DESC, valid_to DESC NULLS LAST,
                 is_current DESC, transaction_date DESC) = 1
),
changes AS (
    SELECT * FROM one_per_day
    QUALIFY struct_pack(${business_columns}) IS DISTINCT FROM lag(struct_pack(${business_columns}))
            OVER (PARTITION BY purchase_id ORDER BY valid_from)
)
SELECT * EXCLUDE (row_hash) REPLACE (
    lead(valid_from) OVER in_order AS valid_to,
    lead(valid_from) OVER in_order IS NULL AS is_current)
FROM changes
WINDOW in_order AS (PARTITION BY purchase_id ORDER BY valid_from)
