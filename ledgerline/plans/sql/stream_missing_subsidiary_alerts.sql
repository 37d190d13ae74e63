SELECT DISTINCT purchase_id, purchase_partition, transaction_datetime AS started_at
FROM purchase p
WHERE purchase_status = 'INICIADA'
  AND transaction_datetime + INTERVAL 168 HOURS < (SELECT max(transaction_datetime) FROM purchase)
  AND NOT EXISTS (
      SELECT 1 FROM purchase_extra_info e
      WHERE e.purchase_id = p.purchase_id AND e.purchase_partition = p.purchase_partition
        AND e.subsidiary IS NOT NULL
        AND e.transaction_datetime <= p.transaction_datetime + INTERVAL 168 HOURS)
