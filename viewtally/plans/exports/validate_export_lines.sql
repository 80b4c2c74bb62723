SELECT file_id,
       CASE WHEN vals[1] = 'video_id' THEN 'header'
            WHEN regexp_full_match(value, '[\x00-\x20]*') THEN 'blank'
            WHEN len(vals) < 8 THEN 'short'
            WHEN len(string_split(value, '"')) % 2 = 0 THEN 'open_quote'
            WHEN vals[4] = '' THEN 'no_channel'
            WHEN real_date IS NULL THEN 'bad_date'
            WHEN ints[8] IS NULL OR ints[8] < 0 THEN 'bad_views'
            ELSE 'ok' END AS verdict,
       count(*) AS line_count,
       min(line_no) AS first_line_no
FROM typed_lines
GROUP BY ALL
UNION ALL
SELECT file_id, 'empty_file', 0, NULL FROM export_files ANTI JOIN export_lines USING (file_id)
