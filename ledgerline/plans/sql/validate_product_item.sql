WITH counts(rule_kind, column_name, checked_count, unexpected_count, share) AS (
    SELECT 'row_count', '*', count(*), 0, 1.00 FROM product_item
    UNION ALL
    SELECT 'not_null', 'prod_item_id', count(*), count(*) - count(prod_item_id), 1 FROM product_item
    UNION ALL
    SELECT 'not_null', 'transaction_date', count(*), count(*) - count(transaction_date), 1
    FROM product_item
    UNION ALL
    SELECT 'not_null', 'transaction_datetime', count(*), count(*) - count(transaction_datetime), 1
    FROM product_item
    UNION ALL
    SELECT 'at_least', 'prod_item_id', count(prod_item_id), count(*) FILTER (prod_item_id < 1), 1
    FROM product_item
    UNION ALL
    SELECT 'at_least', 'prod_item_partition', count(prod_item_partition),
           count(*) FILTER (prod_item_partition < 0), 1
    FROM product_item
    UNION ALL
    SELECT 'at_least', 'item_quantity', count(item_quantity), count(*) FILTER (item_quantity < 1), 1
    FROM product_item
    UNION ALL
    SELECT 'at_least', 'purchase_value', count(purchase_value),
           count(*) FILTER (purchase_value < 0), 1
    FROM product_item
    UNION ALL
    SELECT 'at_least', 'product_id', count(product_id), count(*) FILTER (product_id < 1), 0.95
    FROM product_item
)
${suite_report}
