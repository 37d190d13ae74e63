WITH ${purchases_with_subsidiary},
counted AS (SELECT * FROM purchases_with_subsidiary)
${daily_report}
