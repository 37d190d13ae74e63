WITH requests AS (
    SELECT *, coalesce(ref_date, CAST(requested_at AS DATE) - 1) AS run_date FROM run_request
),
runs AS (
    SELECT DISTINCT run_date FROM requests
    QUALIFY run_date = max(run_date) OVER (ORDER BY requested_at, request_id)
),
${versions}
SELECT * FROM versions
