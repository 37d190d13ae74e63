-- The dates of requested(run_date), or none if a rule fails on a feed.
${whole_table_outcomes},
runs AS (
    SELECT run_date FROM requested
    WHERE NOT EXISTS (SELECT 1 FROM outcomes WHERE table_name != 'gmv_hist' AND NOT success)
)
