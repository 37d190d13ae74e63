buyer_id, producer_id, product_id, subsidiary, purchase_status, order_date, release_date,
purchase_total_value, item_quantity, purchase_value
