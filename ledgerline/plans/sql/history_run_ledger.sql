WITH entries(run_date, opened, closed, new_purchases, gmv) AS (
    SELECT valid_from, 1, 0, 0, IF(release_date IS NULL, 0, purchase_total_value) FROM gmv_hist
    UNION ALL
    SELECT valid_to, 0, 1, 0, IF(release_date IS NULL, 0, -purchase_total_value)
    FROM gmv_hist WHERE valid_to IS NOT NULL
    UNION ALL
    SELECT min(valid_from), 0, 0, 1, 0 FROM gmv_hist GROUP BY purchase_id
)
SELECT run_date, sum(opened)::BIGINT AS opened, sum(closed)::BIGINT AS closed,
       sum(new_purchases)::BIGINT AS new_purchases, coalesce(sum(gmv), 0) AS gmv_change,
       sum(gmv_change) OVER (ORDER BY run_date) AS gmv_running
FROM entries GROUP BY run_date
