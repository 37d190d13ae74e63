${rules},
${table_rows},
parts AS (SELECT DISTINCT table_name, 'all' AS part FROM rules),
part_rows AS (SELECT *, 'all' AS part FROM table_rows),
${outcomes}
