WITH ${whole_table_outcomes}
SELECT * EXCLUDE (part) FROM outcomes
