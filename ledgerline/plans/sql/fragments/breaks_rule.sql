-- Whether the row whose values are in the JSON object `cells` breaks a rule.
coalesce(
    CASE WHEN NOT usable OR rule_kind = 'row_count' THEN false
         WHEN rule_kind = 'not_null' THEN (cells ->> column_name) IS NULL
         WHEN (cells ->> column_name) IS NULL THEN false
         WHEN rule_kind = 'one_of' THEN NOT list_contains(allowed_values, cells ->> column_name)
         WHEN column_type IN ('VARCHAR', 'BOOLEAN') THEN (cells ->> column_name) < min_value
         WHEN column_type IN ('DATE', 'TIMESTAMP')
             THEN TRY_CAST(cells ->> column_name AS TIMESTAMP) < TRY_CAST(min_value AS TIMESTAMP)
         ELSE TRY_CAST(cells ->> column_name AS DECIMAL(38, 2))
              < TRY_CAST(min_value AS DECIMAL(38, 2)) END,
    false)
