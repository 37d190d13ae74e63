WITH numbered AS (
    SELECT purchase_id, valid_from AS changed_on, ${business_columns},
           row_number() OVER (PARTITION BY purchase_id ORDER BY ${oldest_version_first})::INTEGER
               AS version_no
    FROM gmv_hist
),
as_text AS (
    SELECT purchase_id, version_no, changed_on,
           CAST(COLUMNS(* EXCLUDE (purchase_id, version_no, changed_on)) AS VARCHAR)
    FROM numbered
),
cells AS (
    SELECT * FROM as_text UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (${business_columns}))
)
SELECT purchase_id, version_no, column_name, changed_on,
       lag(new_value) OVER (PARTITION BY purchase_id, column_name ORDER BY version_no) AS old_value,
       new_value
FROM cells
QUALIFY version_no > 1 AND old_value IS DISTINCT FROM new_value
