-- The landed item lines that are well formed and have their required fields.
split_lines AS (
    SELECT *, list_transform(string_split(line, ','), lambda field: nullif(field, '')) AS f
    FROM product_item_csv
),
typed_lines AS (
    SELECT line_id, file_name, f,
           IF(f[1] ~ ${integer_form}, TRY_CAST(f[1] AS BIGINT), NULL) AS prod_item_id,
           IF(f[2] ~ ${integer_form}, TRY_CAST(f[2] AS BIGINT), NULL) AS prod_item_partition,
           IF(f[3] ~ ${integer_form}, TRY_CAST(f[3] AS BIGINT), NULL) AS product_id,
           IF(f[4] ~ ${integer_form}, TRY_CAST(f[4] AS INTEGER), NULL) AS item_quantity,
           IF(f[5] ~ ${money_form}, TRY_CAST(f[5] AS DECIMAL(18, 2)), NULL) AS purchase_value,
           IF(f[6] ~ ${item_time_form}, TRY_CAST(f[6] AS TIMESTAMP), NULL)
               AS transaction_datetime,
           IF(f[7] ~ ${day_form}, TRY_CAST(f[7] AS DATE), NULL) AS transaction_date
    FROM split_lines
),
counted_lines AS (
    SELECT *, list_count(list_value(
        UNPACK(CAST(COLUMNS(* EXCLUDE (line_id, file_name, f)) AS VARCHAR)))) AS readable
    FROM typed_lines
),
loaded_items AS (
    SELECT * EXCLUDE (f, readable) FROM counted_lines
    WHERE len(f) = 7 AND list_count(f) = readable AND prod_item_id IS NOT NULL
      AND transaction_datetime IS NOT NULL AND transaction_date IS NOT NULL
)
