SELECT DISTINCT * EXCLUDE (transaction_date) FROM purchase
