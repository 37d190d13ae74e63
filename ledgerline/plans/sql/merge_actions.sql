WITH ${classified}
SELECT *, 'CLOSE' AS merge_action FROM classified WHERE change_type = 'CHANGED'
UNION ALL
SELECT *, 'OPEN' FROM classified WHERE change_type != 'UNCHANGED'
