WITH counted AS (SELECT * FROM gmv_hist WHERE ${in_force_at_quarter_close})
${daily_report}
