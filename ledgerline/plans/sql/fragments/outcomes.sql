-- The outcome of each rule on each of parts(table_name, part), whose rows are in part_rows.
tallies AS (
    SELECT rule_id, table_name, column_name, rule_kind, min_value, mostly, usable, part,
           count(IF(rule_kind IN ('row_count', 'not_null'), CAST(cells AS VARCHAR),
                    cells ->> column_name)) AS checked,
           count(cells) FILTER (WHERE ${breaks_rule}) AS unexpected
    FROM rules JOIN parts USING (table_name) LEFT JOIN part_rows USING (table_name, part)
    GROUP BY ALL
),
outcomes AS (
    SELECT rule_id, table_name, column_name, rule_kind, part,
           IF(usable, checked, NULL) AS checked_count,
           IF(usable, unexpected, NULL) AS unexpected_count,
           usable AND IF(rule_kind = 'row_count', checked >= TRY_CAST(min_value AS BIGINT),
                         checked - unexpected >= coalesce(mostly, 1) * checked) AS success
    FROM tallies
)
