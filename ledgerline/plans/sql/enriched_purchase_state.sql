WITH runs(run_date) AS (VALUES (DATE '2023-07-15')),
${states}
SELECT * EXCLUDE (run_date) FROM states
