-- The two best products of each producer in `sales`.
best_products AS (
    SELECT producer_id,
           row_number() OVER (
               PARTITION BY producer_id
               ORDER BY sum(purchase_total_value) DESC NULLS LAST, product_id NULLS LAST
           )::INTEGER AS rank_no,
           product_id, sum(purchase_total_value) AS total_revenue
    FROM sales WHERE release_date IS NOT NULL
    GROUP BY producer_id, product_id
    QUALIFY rank_no <= 2
)
