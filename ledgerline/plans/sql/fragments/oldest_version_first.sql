valid_from, valid_to NULLS LAST, purchase_partition NULLS FIRST, buyer_id NULLS FIRST,
producer_id NULLS FIRST, product_id NULLS FIRST, subsidiary NULLS FIRST,
purchase_status NULLS FIRST, order_date NULLS FIRST, release_date NULLS FIRST,
purchase_total_value NULLS FIRST, item_quantity NULLS FIRST, purchase_value NULLS FIRST,
row_hash, is_current, transaction_date, transaction_datetime
