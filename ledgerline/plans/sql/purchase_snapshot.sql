SELECT * FROM purchase WHERE transaction_date <= DATE '2023-07-15'
QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY ${newest_purchase_first}) = 1
