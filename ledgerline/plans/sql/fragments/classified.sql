runs(run_date) AS (VALUES (DATE '2023-07-15')),
${states},
in_force AS (
    SELECT purchase_id, struct_pack(${business_columns}) AS stored
    FROM gmv_hist JOIN runs ON valid_from <= run_date AND coalesce(valid_to > run_date, true)
),
classified AS (
    SELECT states.* EXCLUDE (run_date),
           CASE WHEN count(stored) = 0 THEN 'NEW'
                WHEN bool_or(stored IS DISTINCT FROM struct_pack(${business_columns}))
                    THEN 'CHANGED'
                ELSE 'UNCHANGED' END AS change_type
    FROM states LEFT JOIN in_force USING (purchase_id)
    GROUP BY ALL
)
