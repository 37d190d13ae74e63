WITH first_history AS (
    WITH requested(run_date) AS (VALUES (DATE '2023-07-15')),
    ${gated_runs},
    ${merged_history}
    SELECT *, 0 AS row_hash FROM merged_history
),
landed_purchases AS (
    WITH ${purchase_lines}
    SELECT * EXCLUDE (line_id, line, well_formed),
           well_formed AND purchase_id IS NOT NULL AND transaction_datetime IS NOT NULL
               AND transaction_date IS NOT NULL AS loadable
    FROM purchase_lines
),
landed_items AS (
    WITH ${loaded_items}
    SELECT * EXCLUDE (line_id, line), prod_item_id IS NOT NULL AS loadable
    FROM product_item_csv LEFT JOIN loaded_items USING (line_id, file_name)
    WHERE line != 'prod_item_id,prod_item_partition,product_id,item_quantity,purchase_value,'
                  || 'transaction_datetime,transaction_date'
),
rejected AS (
    WITH ${rules},
    part_rows AS (
        SELECT 'purchase' AS table_name, file_name AS part, to_json(t) AS cells
        FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM landed_purchases) t
        UNION ALL
        SELECT 'product_item', file_name, to_json(t)
        FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM landed_items) t
    ),
    parts AS (SELECT DISTINCT table_name, part FROM part_rows),
    ${outcomes}
    SELECT table_name, part FROM outcomes WHERE NOT success
    UNION SELECT table_name, part FROM part_rows WHERE (cells ->> 'loadable') = 'false'
),
all_purchases AS (
    SELECT * EXCLUDE (file_name, loadable) FROM landed_purchases
    WHERE file_name NOT IN (SELECT part FROM rejected WHERE table_name = 'purchase')
    EXCEPT SELECT * FROM purchase
    UNION ALL SELECT * FROM purchase
),
all_items AS (
    SELECT * EXCLUDE (file_name, loadable) FROM landed_items
    WHERE file_name NOT IN (SELECT part FROM rejected WHERE table_name = 'product_item')
    EXCEPT SELECT * FROM product_item
    UNION ALL SELECT * FROM product_item
)
-- The second run is the first one again, on tables of the same names that hold more.
SELECT * FROM (
    WITH purchase AS (SELECT * FROM all_purchases),
    product_item AS (SELECT * FROM all_items),
    gmv_hist AS (SELECT * FROM first_history),
    requested(run_date) AS (VALUES (DATE '2023-07-31')),
    ${gated_runs},
    ${merged_history}
    SELECT * FROM merged_history
)
