WITH counts(rule_kind, column_name, checked_count, unexpected_count, share) AS (
    SELECT 'row_count', '*', count(*), 0, 1.00 FROM purchase_extra_info
    UNION ALL
    SELECT 'not_null', 'purchase_id', count(*), count(*) - count(purchase_id), 1
    FROM purchase_extra_info
    UNION ALL
    SELECT 'not_null', 'transaction_date', count(*), count(*) - count(transaction_date), 1
    FROM purchase_extra_info
    UNION ALL
    SELECT 'not_null', 'transaction_datetime', count(*), count(*) - count(transaction_datetime), 1
    FROM purchase_extra_info
    UNION ALL
    SELECT 'not_null', 'subsidiary', count(*), count(*) - count(subsidiary), 0.90
    FROM purchase_extra_info
    UNION ALL
    SELECT 'at_least', 'purchase_id', count(purchase_id), count(*) FILTER (purchase_id < 1), 1
    FROM purchase_extra_info
    UNION ALL
    SELECT 'at_least', 'purchase_partition', count(purchase_partition),
           count(*) FILTER (purchase_partition < 0), 1
    FROM purchase_extra_info
    UNION ALL
    SELECT 'one_of', 'subsidiary', count(subsidiary),
           count(*) FILTER (subsidiary NOT IN ('nacional', 'internacional')), 0.90
    FROM purchase_extra_info
)
${suite_report}
