WITH ${latest_purchases}
SELECT * FROM latest_purchases
