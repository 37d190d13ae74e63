WITH counted AS (SELECT * FROM gmv_hist WHERE is_current)
${daily_report}
ORDER BY gmv_date DESC, subsidiary NULLS LAST
