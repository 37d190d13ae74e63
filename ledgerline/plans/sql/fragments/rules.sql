-- The stored rules of the four tables, with the type of their column and whether they are usable.
column_types AS (
    SELECT 'purchase' AS table_name, column_name, column_type FROM (DESCRIBE purchase)
    UNION ALL SELECT 'product_item', column_name, column_type FROM (DESCRIBE product_item)
    UNION ALL
    SELECT 'purchase_extra_info', column_name, column_type FROM (DESCRIBE purchase_extra_info)
    UNION ALL SELECT 'gmv_hist', column_name, column_type FROM (DESCRIBE gmv_hist)
),
rules AS (
    SELECT *,
           CASE WHEN rule_kind = 'row_count' THEN TRY_CAST(min_value AS BIGINT) IS NOT NULL
                WHEN column_type IS NULL THEN false
                WHEN rule_kind = 'not_null' THEN true
                WHEN rule_kind = 'one_of' THEN allowed_values IS NOT NULL
                WHEN rule_kind != 'at_least' THEN false
                WHEN column_type = 'VARCHAR' THEN min_value IS NOT NULL
                WHEN column_type = 'BOOLEAN' THEN TRY_CAST(min_value AS BOOLEAN) IS NOT NULL
                WHEN column_type IN ('DATE', 'TIMESTAMP')
                    THEN TRY_CAST(min_value AS TIMESTAMP) IS NOT NULL
                ELSE TRY_CAST(min_value AS DECIMAL(38, 2)) IS NOT NULL END AS usable
    FROM quality_rule LEFT JOIN column_types USING (table_name, column_name)
    WHERE table_name IN ('purchase', 'product_item', 'purchase_extra_info', 'gmv_hist')
)
