WITH counted AS (
    SELECT * FROM gmv_hist
    WHERE valid_from <= DATE '2023-06-30' AND (valid_to IS NULL OR valid_to > DATE '2023-06-30')
)
${daily_report}
