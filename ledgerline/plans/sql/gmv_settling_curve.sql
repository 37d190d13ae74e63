WITH aged AS (
    SELECT *, unnest([0, 1, 3, 7, 14, 30, 90]) AS age_days
    FROM gmv_hist WHERE release_date + 90 <= DATE '2023-06-30'
),
sums AS (
    SELECT CAST(date_trunc('month', release_date) AS DATE) AS gmv_month, age_days,
           coalesce(sum(purchase_total_value) FILTER (
               valid_from <= release_date + age_days
               AND coalesce(valid_to > release_date + age_days, true)), 0) AS gmv_known,
           coalesce(sum(purchase_total_value) FILTER (is_current), 0) AS gmv_now
    FROM aged GROUP BY ALL
)
SELECT *, gmv_known::DOUBLE / nullif(gmv_now, 0)::DOUBLE AS share_known FROM sums
