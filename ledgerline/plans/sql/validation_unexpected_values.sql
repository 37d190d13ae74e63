WITH ${rules},
${table_rows},
offenders AS (
    SELECT rule_id, cells ->> column_name AS unexpected_value, count(*) AS row_count
    FROM rules JOIN table_rows USING (table_name)
    WHERE rule_kind IN ('at_least', 'one_of') AND ${breaks_rule}
    GROUP BY ALL
)
SELECT rule_id,
       row_number() OVER (PARTITION BY rule_id ORDER BY row_count DESC, unexpected_value)::INTEGER
           AS rank_no,
       unexpected_value, row_count
FROM offenders QUALIFY rank_no <= 20
