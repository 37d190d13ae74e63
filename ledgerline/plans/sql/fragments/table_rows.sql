-- Every row of the four tables, with its values as text in the JSON object `cells`.
table_rows AS (
    SELECT 'purchase' AS table_name, to_json(t) AS cells
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM purchase) t
    UNION ALL
    SELECT 'product_item', to_json(t) FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM product_item) t
    UNION ALL
    SELECT 'purchase_extra_info', to_json(t)
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM purchase_extra_info) t
    UNION ALL
    SELECT 'gmv_hist', to_json(t) FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM gmv_hist) t
)
