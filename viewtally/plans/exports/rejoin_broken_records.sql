WITH marked AS (
    SELECT file_id, line_no, value,
           line_no = min(line_no) OVER (PARTITION BY file_id)
               OR vals[1] = 'video_id'
               OR regexp_full_match(vals[2], '[0-9]{2}\.[0-9]{2}\.[0-9]{2}') AS opens
    FROM given_lines
), owned AS (
    SELECT *, max(line_no) FILTER (opens) OVER (PARTITION BY file_id ORDER BY line_no) AS opener
    FROM marked
)
SELECT file_id, opener AS line_no, count(*) AS line_count,
       string_agg(value, ' ' ORDER BY owned.line_no) AS record
FROM owned
GROUP BY file_id, opener
