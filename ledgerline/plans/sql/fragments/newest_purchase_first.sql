transaction_datetime DESC, purchase_partition DESC NULLS LAST, buyer_id DESC NULLS LAST,
prod_item_id DESC NULLS LAST, prod_item_partition DESC NULLS LAST, order_date DESC NULLS LAST,
release_date DESC NULLS LAST, producer_id DESC NULLS LAST, purchase_total_value DESC NULLS LAST,
purchase_status DESC NULLS LAST, transaction_date DESC
