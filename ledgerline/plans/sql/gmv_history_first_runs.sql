WITH requested(run_date) AS (
    VALUES (DATE '2023-01-20'), (DATE '2023-02-05'), (DATE '2023-04-10'), (DATE '2023-07-15')
),
${gated_runs},
${versions}
SELECT * FROM versions
