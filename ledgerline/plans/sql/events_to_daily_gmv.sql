WITH requested(run_date) AS (VALUES (DATE '2023-07-15')),
${gated_runs},
${states},
counted AS (SELECT * FROM states)
${daily_report}
