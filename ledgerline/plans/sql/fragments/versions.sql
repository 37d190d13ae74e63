-- The history that the dates of runs(run_date) leave when they start from nothing.
${states},
changed_states AS (
    SELECT * FROM states
    QUALIFY struct_pack(${business_columns}) IS DISTINCT FROM
            lag(struct_pack(${business_columns})) OVER (PARTITION BY purchase_id ORDER BY run_date)
),
versions AS (
    SELECT purchase_id, purchase_partition, ${business_columns},
           run_date AS valid_from,
           lead(run_date) OVER (PARTITION BY purchase_id ORDER BY run_date) AS valid_to,
           valid_to IS NULL AS is_current,
           transaction_date, transaction_datetime
    FROM changed_states
)
