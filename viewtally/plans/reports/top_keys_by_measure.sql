WITH totals AS (
    SELECT vals[1] AS group_key, sum(coalesce(ints[9], 0))::BIGINT AS total
    FROM typed_lines
    WHERE value <> (SELECT value FROM export_lines ORDER BY file_id, line_no LIMIT 1)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY total DESC, group_key)::INT AS rank, group_key, total
FROM totals
QUALIFY rank <= 100
