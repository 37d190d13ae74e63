-- The landed purchase lines other than headers, with their typed fields.
split_lines AS (
    SELECT *, list_transform(string_split(line, ','), lambda field: nullif(field, '')) AS f
    FROM purchase_csv
    WHERE line != 'purchase_id,purchase_partition,buyer_id,prod_item_id,prod_item_partition,'
                  || 'order_date,release_date,producer_id,purchase_total_value,purchase_status,'
                  || 'transaction_datetime,transaction_date'
),
typed_lines AS (
    SELECT line_id, file_name, line, f,
           IF(f[1] ~ ${integer_form}, TRY_CAST(f[1] AS BIGINT), NULL) AS purchase_id,
           IF(f[2] ~ ${integer_form}, TRY_CAST(f[2] AS BIGINT), NULL) AS purchase_partition,
           IF(f[3] ~ ${integer_form}, TRY_CAST(f[3] AS BIGINT), NULL) AS buyer_id,
           IF(f[4] ~ ${integer_form}, TRY_CAST(f[4] AS BIGINT), NULL) AS prod_item_id,
           IF(f[5] ~ ${integer_form}, TRY_CAST(f[5] AS BIGINT), NULL) AS prod_item_partition,
           IF(f[6] ~ ${day_form}, TRY_CAST(f[6] AS DATE), NULL) AS order_date,
           IF(f[7] ~ ${day_form}, TRY_CAST(f[7] AS DATE), NULL) AS release_date,
           IF(f[8] ~ ${integer_form}, TRY_CAST(f[8] AS BIGINT), NULL) AS producer_id,
           IF(f[9] ~ ${money_form}, TRY_CAST(f[9] AS DECIMAL(18, 2)), NULL) AS purchase_total_value,
           f[10] AS purchase_status,
           IF(f[11] ~ ${purchase_time_form}, TRY_CAST(f[11] AS TIMESTAMP), NULL)
               AS transaction_datetime,
           IF(f[12] ~ ${day_form}, TRY_CAST(f[12] AS DATE), NULL) AS transaction_date
    FROM split_lines
),
purchase_lines AS (
    SELECT * EXCLUDE (f),
           len(f) = 12 AND list_count(f) = list_count(list_value(
               UNPACK(CAST(COLUMNS(* EXCLUDE (line_id, file_name, line, f)) AS VARCHAR))))
               AS well_formed
    FROM typed_lines
)
