WITH ${classified}
SELECT purchase_id, change_type FROM classified
