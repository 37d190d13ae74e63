transaction_datetime DESC, product_id DESC NULLS LAST, item_quantity DESC NULLS LAST,
purchase_value DESC NULLS LAST, transaction_date DESC
