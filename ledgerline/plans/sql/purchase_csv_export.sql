SELECT * REPLACE (nullif(purchase_status, '') AS purchase_status) FROM purchase
