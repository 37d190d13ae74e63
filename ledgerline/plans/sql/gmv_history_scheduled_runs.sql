WITH requested(run_date) AS (VALUES (DATE '2023-07-13'), (DATE '2023-07-14'), (DATE '2023-07-15')),
${gated_runs},
${merged_history}
SELECT * FROM merged_history
