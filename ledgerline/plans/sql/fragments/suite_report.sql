-- The report on counts(rule_kind, column_name, checked_count, unexpected_count, share).
SELECT rule_kind, column_name, checked_count, CAST(unexpected_count AS BIGINT) AS unexpected_count,
       100 * unexpected_count / nullif(checked_count, 0) AS unexpected_percent,
       IF(rule_kind = 'row_count', checked_count > 0,
          checked_count - unexpected_count >= share * checked_count) AS success
FROM counts
