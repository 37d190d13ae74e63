SELECT purchase_id, ${business_columns}, valid_from AS effective_since
FROM gmv_hist WHERE is_current AND release_date IS NOT NULL
