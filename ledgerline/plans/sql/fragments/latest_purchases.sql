latest_purchases AS (
    SELECT * FROM purchase
    QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY ${newest_purchase_first}) = 1
)
