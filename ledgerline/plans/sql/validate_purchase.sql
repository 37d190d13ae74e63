WITH counts(rule_kind, column_name, checked_count, unexpected_count, share) AS (
    SELECT 'row_count', '*', count(*), 0, 1.00 FROM purchase
    UNION ALL
    SELECT 'not_null', 'purchase_id', count(*), count(*) - count(purchase_id), 1 FROM purchase
    UNION ALL
    SELECT 'not_null', 'transaction_date', count(*), count(*) - count(transaction_date), 1
    FROM purchase
    UNION ALL
    SELECT 'not_null', 'transaction_datetime', count(*), count(*) - count(transaction_datetime), 1
    FROM purchase
    UNION ALL
    SELECT 'not_null', 'order_date', count(*), count(*) - count(order_date), 1 FROM purchase
    UNION ALL
    SELECT 'at_least', 'purchase_id', count(purchase_id), count(*) FILTER (purchase_id < 1), 1
    FROM purchase
    UNION ALL
    SELECT 'at_least', 'purchase_total_value', count(purchase_total_value),
           count(*) FILTER (purchase_total_value < 0), 1
    FROM purchase
    UNION ALL
    SELECT 'at_least', 'buyer_id', count(buyer_id), count(*) FILTER (buyer_id < 1), 0.99
    FROM purchase
    UNION ALL
    SELECT 'at_least', 'producer_id', count(producer_id), count(*) FILTER (producer_id < 1), 0.99
    FROM purchase
    UNION ALL
    SELECT 'at_least', 'prod_item_id', count(prod_item_id), count(*) FILTER (prod_item_id < 1), 0.99
    FROM purchase
    UNION ALL
    SELECT 'at_least', 'purchase_partition', count(purchase_partition),
           count(*) FILTER (purchase_partition < 0), 0.99
    FROM purchase
    UNION ALL
    SELECT 'one_of', 'purchase_status', count(purchase_status),
           count(*) FILTER (purchase_status NOT IN ${statuses}), 0.95
    FROM purchase
)
${suite_report}
