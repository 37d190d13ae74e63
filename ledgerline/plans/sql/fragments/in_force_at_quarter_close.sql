(valid_from <= DATE '2023-03-31' AND (valid_to IS NULL OR valid_to > DATE '2023-03-31'))
