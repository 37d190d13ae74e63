transaction_datetime, purchase_partition NULLS FIRST, buyer_id NULLS FIRST,
prod_item_id NULLS FIRST, prod_item_partition NULLS FIRST, order_date NULLS FIRST,
release_date NULLS FIRST, producer_id NULLS FIRST, purchase_total_value NULLS FIRST,
purchase_status NULLS FIRST, transaction_date
