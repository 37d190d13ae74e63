WITH runs(run_date) AS (VALUES (DATE '2021-12-31'), (DATE '2022-12-31'), (DATE '2023-07-15')),
${versions}
SELECT * FROM versions
