WITH ${loaded_items}
SELECT * FROM loaded_items
