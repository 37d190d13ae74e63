WITH paid AS (SELECT * FROM gmv_hist WHERE is_current AND release_date IS NOT NULL),
calendar AS (
    SELECT subsidiary,
           unnest(generate_series(min(release_date), max(release_date), INTERVAL 1 DAY))::DATE
               AS gmv_date
    FROM paid GROUP BY subsidiary
),
days AS (
    SELECT c.subsidiary, gmv_date, coalesce(sum(purchase_total_value), 0) AS gmv
    FROM calendar c
    LEFT JOIN paid p ON c.subsidiary IS NOT DISTINCT FROM p.subsidiary AND gmv_date = release_date
    GROUP BY ALL
)
SELECT *,
       sum(gmv) OVER (PARTITION BY subsidiary ORDER BY gmv_date ROWS 6 PRECEDING) AS gmv_7_days,
       sum(gmv) OVER (PARTITION BY subsidiary, last_day(gmv_date) ORDER BY gmv_date)
           AS gmv_month_to_date
FROM days
