SELECT file_id, min(file_id) OVER (PARTITION BY content) AS original_file_id, line_count
FROM (
    SELECT file_id, string_agg(value, chr(10) ORDER BY line_no) AS content, count(*) AS line_count
    FROM export_lines
    GROUP BY file_id
)
QUALIFY file_id <> original_file_id
