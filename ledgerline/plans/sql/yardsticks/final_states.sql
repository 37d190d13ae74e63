-- Each purchase with a known status: its latest values, at the time of its first event.
WITH ${latest_purchases},
starts AS (SELECT purchase_id, min(transaction_datetime) AS started FROM purchase GROUP BY ALL)
SELECT * EXCLUDE (started) REPLACE (started AS transaction_datetime)
FROM latest_purchases JOIN starts USING (purchase_id)
WHERE purchase_status IN ${statuses}
