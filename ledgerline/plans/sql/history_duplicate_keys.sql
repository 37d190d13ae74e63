SELECT purchase_id, valid_from, count(*) AS qtd FROM gmv_hist GROUP BY ALL HAVING qtd > 1
