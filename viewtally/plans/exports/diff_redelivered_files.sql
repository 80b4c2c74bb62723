WITH redeliveries AS (
    SELECT file_id,
           lag(file_id) OVER (PARTITION BY file_name ORDER BY delivered_at, file_id)
               AS previous_file_id
    FROM export_files
    QUALIFY previous_file_id IS NOT NULL
), new_lines AS (
    SELECT file_id, value FROM redeliveries JOIN export_lines USING (file_id)
), old_lines AS (
    SELECT r.file_id, value FROM redeliveries r JOIN export_lines l ON l.file_id = previous_file_id
), changes AS (
    SELECT file_id, 'kept' AS change FROM (FROM new_lines INTERSECT ALL FROM old_lines)
    UNION ALL
    SELECT file_id, 'added' FROM (FROM new_lines EXCEPT ALL FROM old_lines)
    UNION ALL
    SELECT file_id, 'removed' FROM (FROM old_lines EXCEPT ALL FROM new_lines)
)
SELECT file_id, previous_file_id,
       count(*) FILTER (change = 'kept') AS kept_lines,
       count(*) FILTER (change = 'added') AS added_lines,
       count(*) FILTER (change = 'removed') AS removed_lines
FROM redeliveries LEFT JOIN changes USING (file_id)
GROUP BY file_id, previous_file_id
