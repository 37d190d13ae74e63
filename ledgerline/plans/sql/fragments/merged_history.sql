-- gmv_hist after the dates of runs(run_date). A purchase's first version is not added if all its
-- stored current rows already say the same; the first version that is added closes these rows.
${versions},
stored_current AS (
    SELECT purchase_id, struct_pack(${business_columns}) AS stored FROM gmv_hist WHERE is_current
),
first_versions AS (
    SELECT purchase_id, valid_from, struct_pack(${business_columns}) AS state FROM versions
    QUALIFY valid_from = min(valid_from) OVER (PARTITION BY purchase_id)
),
already_stored AS (
    SELECT purchase_id, valid_from
    FROM first_versions JOIN stored_current USING (purchase_id)
    GROUP BY ALL HAVING bool_and(stored IS NOT DISTINCT FROM state)
),
added AS (SELECT * FROM versions ANTI JOIN already_stored USING (purchase_id, valid_from)),
closings AS (SELECT purchase_id, min(valid_from) AS closed_on FROM added GROUP BY ALL),
merged_history AS (
    SELECT purchase_id, purchase_partition, ${business_columns}, valid_from,
           IF(is_current, coalesce(closed_on, valid_to), valid_to) AS valid_to,
           is_current AND closed_on IS NULL AS is_current,
           transaction_date, transaction_datetime
    FROM gmv_hist LEFT JOIN closings USING (purchase_id)
    UNION ALL
    SELECT * FROM added
)
