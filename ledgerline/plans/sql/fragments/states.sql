-- The state of each purchase on those dates of runs(run_date) that see news about it.
news AS (
    SELECT purchase_id, transaction_date FROM purchase
    UNION SELECT purchase_id, transaction_date FROM purchase_extra_info
    UNION SELECT purchase_id, i.transaction_date
          FROM purchase JOIN product_item i USING (prod_item_id, prod_item_partition)
),
revisits AS (
    SELECT DISTINCT purchase_id, run_date FROM news ASOF JOIN runs ON transaction_date <= run_date
),
purchases_on_runs AS (
    SELECT * RENAME (transaction_date AS booked, transaction_datetime AS happened)
    FROM purchase JOIN revisits USING (purchase_id) WHERE transaction_date <= run_date
    QUALIFY row_number() OVER (
        PARTITION BY run_date, purchase_id ORDER BY ${newest_purchase_first}) = 1
),
with_items AS (
    SELECT p.*, product_id, item_quantity, purchase_value
    FROM purchases_on_runs p
    LEFT JOIN product_item i
           ON p.prod_item_id = i.prod_item_id AND p.prod_item_partition = i.prod_item_partition
          AND transaction_date <= run_date
    QUALIFY row_number() OVER (PARTITION BY run_date, purchase_id ORDER BY ${newest_item_first}) = 1
),
with_subsidiaries AS (
    SELECT p.*, subsidiary
    FROM with_items p
    LEFT JOIN purchase_extra_info e
           ON p.purchase_id = e.purchase_id AND p.purchase_partition = e.purchase_partition
          AND transaction_date <= run_date
    QUALIFY row_number() OVER (
        PARTITION BY run_date, p.purchase_id ORDER BY ${newest_extra_info_first}) = 1
),
states AS (
    SELECT run_date, purchase_id, purchase_partition, ${business_columns},
           booked AS transaction_date, happened AS transaction_datetime
    FROM with_subsidiaries
)
