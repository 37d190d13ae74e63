-- A run on a day without bookings changes nothing, so only booking days are replayed.
WITH booking_days(run_date) AS (
    SELECT transaction_date FROM purchase
    UNION SELECT transaction_date FROM product_item
    UNION SELECT transaction_date FROM purchase_extra_info
),
runs AS (SELECT * FROM booking_days WHERE run_date <= DATE '2023-07-15'),
${versions}
SELECT * FROM versions
