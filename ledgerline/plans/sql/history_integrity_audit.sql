WITH neighbours AS (
    SELECT *, lead(valid_from) OVER in_order AS next_from,
           struct_pack(${business_columns}) AS content,
           lead(struct_pack(${business_columns})) OVER in_order AS next_content
    FROM gmv_hist
    WINDOW in_order AS (PARTITION BY purchase_id ORDER BY ${oldest_version_first})
)
SELECT purchase_id, 'DUPLICATE_KEY' AS problem FROM neighbours WHERE valid_from = next_from
UNION
SELECT purchase_id, 'CURRENT_COUNT' FROM gmv_hist GROUP BY ALL HAVING count_if(is_current) != 1
UNION SELECT purchase_id, 'FLAG_MISMATCH' FROM gmv_hist WHERE is_current != (valid_to IS NULL)
UNION SELECT purchase_id, 'BAD_PERIOD' FROM gmv_hist WHERE valid_to <= valid_from
UNION SELECT purchase_id, 'GAP' FROM neighbours WHERE valid_to < next_from
UNION
SELECT purchase_id, 'OVERLAP' FROM neighbours
WHERE next_from IS NOT NULL AND (valid_to IS NULL OR valid_to > next_from)
UNION
SELECT purchase_id, 'NO_CHANGE' FROM neighbours WHERE content IS NOT DISTINCT FROM next_content
