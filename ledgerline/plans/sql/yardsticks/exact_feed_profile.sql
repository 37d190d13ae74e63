WITH cells AS (
    SELECT 'purchase' AS table_name, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM purchase)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'product_item', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM product_item)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'purchase_extra_info', *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM purchase_extra_info)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count
FROM cells GROUP BY ALL
