WITH paid AS (
    SELECT *, CAST(year(release_date) AS INTEGER) AS gmv_year,
           CAST(month(release_date) AS INTEGER) AS gmv_month
    FROM gmv_hist WHERE is_current AND release_date IS NOT NULL
)
SELECT CASE grouping(gmv_year, gmv_month, subsidiary)
           WHEN 0 THEN 'subsidiary' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'total'
       END AS grain,
       gmv_year, gmv_month, subsidiary,
       sum(purchase_total_value) AS gmv, count(DISTINCT purchase_id) AS qty_purchases
FROM paid GROUP BY ROLLUP (gmv_year, gmv_month, subsidiary)
