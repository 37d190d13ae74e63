WITH reported AS (
    SELECT *, dense_rank() OVER (ORDER BY release_date, subsidiary NULLS FIRST) AS booking
    FROM gmv_hist WHERE release_date <= DATE '2023-03-31'
),
was AS (
    SELECT purchase_id, max(release_date) AS paid_on, max(booking) AS booking,
           sum(purchase_total_value) AS gmv
    FROM reported WHERE ${in_force_at_quarter_close} GROUP BY ALL
),
now AS (
    SELECT purchase_id, max(release_date) AS paid_on, max(booking) AS booking,
           sum(purchase_total_value) AS gmv
    FROM reported WHERE is_current GROUP BY ALL
),
shapes AS (
    SELECT purchase_id, count(*) FILTER (is_current) AS current_rows,
           count(*) FILTER ${in_force_at_quarter_close} AS rows_in_force,
           bool_or(valid_from <= DATE '2023-03-31') AS had_begun
    FROM gmv_hist GROUP BY ALL
),
compared AS (
    SELECT coalesce(now.gmv, 0) - coalesce(was.gmv, 0) AS change,
           CASE WHEN change = 0 AND was.booking = now.booking THEN NULL
                WHEN current_rows = 0 THEN 'HISTORY_LACKS_CURRENT_VERSION'
                WHEN current_rows > 1 THEN 'HISTORY_REPEATS_CURRENT_VERSION'
                WHEN rows_in_force > 1 THEN 'HISTORY_OVERLAP'
                WHEN rows_in_force = 0 AND had_begun THEN 'HISTORY_GAP'
                WHEN was.paid_on IS NULL THEN 'PAYMENT_REPORTED_LATE'
                WHEN now.paid_on IS NULL THEN 'PAYMENT_WITHDRAWN_OR_POSTPONED'
                WHEN change != 0 THEN 'VALUE_CORRECTED'
                WHEN was.paid_on != now.paid_on THEN 'PAYMENT_DAY_MOVED'
                WHEN was.booking != now.booking THEN 'SUBSIDIARY_CHANGED' END AS cause
    FROM was FULL JOIN now USING (purchase_id) JOIN shapes USING (purchase_id)
)
SELECT cause, count(*) AS purchase_count, sum(change) AS difference
FROM compared WHERE cause IS NOT NULL GROUP BY ALL
