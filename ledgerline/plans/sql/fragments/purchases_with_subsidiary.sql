${latest_purchases},
latest_extra_info AS (
    SELECT * FROM purchase_extra_info
    QUALIFY row_number() OVER (
        PARTITION BY purchase_id, purchase_partition ORDER BY ${newest_extra_info_first}) = 1
),
purchases_with_subsidiary AS (
    SELECT p.*, e.subsidiary
    FROM latest_purchases p LEFT JOIN latest_extra_info e USING (purchase_id, purchase_partition)
)
