WITH contents AS (
    SELECT *, struct_pack(purchase_partition, buyer_id, prod_item_id, prod_item_partition,
                          order_date, release_date, producer_id, purchase_total_value,
                          purchase_status) AS content
    FROM purchase
)
SELECT * EXCLUDE (content) FROM contents
QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY purchase_id ORDER BY ${oldest_purchase_first})
