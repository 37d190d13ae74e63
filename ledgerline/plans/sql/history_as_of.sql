SELECT * EXCLUDE (row_hash) FROM gmv_hist WHERE ${in_force_at_quarter_close}
