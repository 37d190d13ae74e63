SELECT purchase_id, valid_from, valid_to, is_current, buyer_id, release_date, purchase_total_value
FROM gmv_hist WHERE purchase_id = 55
