WITH ${purchase_lines}
SELECT * EXCLUDE (line_id, file_name, line, well_formed) FROM purchase_lines
WHERE well_formed AND purchase_id IS NOT NULL AND transaction_datetime IS NOT NULL
  AND transaction_date IS NOT NULL
EXCEPT
SELECT * FROM purchase
