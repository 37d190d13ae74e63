WITH counts(rule_kind, column_name, checked_count, unexpected_count, share) AS (
    SELECT 'not_null', 'purchase_id', count(*), count(*) - count(purchase_id), 1.00 FROM gmv_hist
    UNION ALL
    SELECT 'not_null', 'valid_from', count(*), count(*) - count(valid_from), 1 FROM gmv_hist
    UNION ALL
    SELECT 'not_null', 'is_current', count(*), count(*) - count(is_current), 1 FROM gmv_hist
    UNION ALL
    SELECT 'not_null', 'transaction_date', count(*), count(*) - count(transaction_date), 1
    FROM gmv_hist
    UNION ALL
    SELECT 'at_least', 'purchase_id', count(purchase_id), count(*) FILTER (purchase_id < 1), 1
    FROM gmv_hist
    UNION ALL
    SELECT 'at_least', 'purchase_total_value', count(purchase_total_value),
           count(*) FILTER (purchase_total_value < 0), 1
    FROM gmv_hist
    UNION ALL
    SELECT 'at_least', 'valid_from', count(valid_from),
           count(*) FILTER (valid_from < DATE '2020-01-01'), 1
    FROM gmv_hist
    UNION ALL
    SELECT 'one_of', 'is_current', count(is_current), 0, 1 FROM gmv_hist
    UNION ALL
    SELECT 'one_of', 'subsidiary', count(subsidiary),
           count(*) FILTER (subsidiary NOT IN ('nacional', 'internacional')), 0.85
    FROM gmv_hist
    UNION ALL
    SELECT 'one_of', 'purchase_status', count(purchase_status),
           count(*) FILTER (purchase_status NOT IN ${statuses}), 0.99
    FROM gmv_hist
    UNION ALL
    SELECT 'unique', 'purchase_id,valid_from', count(*), count(*) FILTER (copies > 1), 1
    FROM (SELECT count(*) OVER (PARTITION BY purchase_id, valid_from) AS copies FROM gmv_hist)
)
${suite_report}
