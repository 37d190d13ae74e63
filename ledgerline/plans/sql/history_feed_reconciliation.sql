WITH runs(run_date) AS (VALUES (DATE '2023-07-15')),
${states},
current_versions AS (SELECT * FROM gmv_hist WHERE is_current),
compared AS (
    SELECT purchase_id, count(s.run_date) > 0 AS in_feed, count(h.valid_from) > 0 AS in_history,
           concat_ws(',',
               max('buyer_id') FILTER (s.buyer_id IS DISTINCT FROM h.buyer_id),
               max('producer_id') FILTER (s.producer_id IS DISTINCT FROM h.producer_id),
               max('product_id') FILTER (s.product_id IS DISTINCT FROM h.product_id),
               max('subsidiary') FILTER (s.subsidiary IS DISTINCT FROM h.subsidiary),
               max('purchase_status') FILTER (s.purchase_status IS DISTINCT FROM h.purchase_status),
               max('order_date') FILTER (s.order_date IS DISTINCT FROM h.order_date),
               max('release_date') FILTER (s.release_date IS DISTINCT FROM h.release_date),
               max('purchase_total_value')
                   FILTER (s.purchase_total_value IS DISTINCT FROM h.purchase_total_value),
               max('item_quantity') FILTER (s.item_quantity IS DISTINCT FROM h.item_quantity),
               max('purchase_value') FILTER (s.purchase_value IS DISTINCT FROM h.purchase_value)
           ) AS differing
    FROM states s FULL JOIN current_versions h USING (purchase_id)
    GROUP BY purchase_id
)
SELECT CASE WHEN NOT in_history THEN 'ONLY_FEED' WHEN NOT in_feed THEN 'ONLY_HISTORY'
            WHEN differing = '' THEN 'EQUAL' ELSE 'DIFFERENT' END AS verdict,
       IF(in_feed AND in_history, differing, '') AS differing_columns,
       count(*) AS purchase_count
FROM compared GROUP BY ALL
