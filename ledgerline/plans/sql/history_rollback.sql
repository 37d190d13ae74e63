SELECT * EXCLUDE (row_hash) REPLACE (
    IF(valid_to > DATE '2023-04-10', NULL, valid_to) AS valid_to,
    IF(valid_to > DATE '2023-04-10', true, is_current) AS is_current
)
FROM gmv_hist WHERE valid_from <= DATE '2023-04-10'
