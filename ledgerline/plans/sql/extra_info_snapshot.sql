SELECT * FROM purchase_extra_info WHERE transaction_date <= DATE '2023-07-15'
QUALIFY row_number() OVER (
    PARTITION BY purchase_id, purchase_partition ORDER BY ${newest_extra_info_first}) = 1
