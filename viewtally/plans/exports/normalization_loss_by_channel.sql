SELECT channel_title,
       count(*) FILTER (coalesce(ints[8], 0) <> coalesce(stated_views, 0)) AS damaged_lines,
       sum(coalesce(ints[8], 0))::BIGINT AS views_before,
       sum(coalesce(stated_views, 0))::BIGINT AS views_after
FROM typed_lines JOIN normalized_values USING (file_id, line_no)
GROUP BY channel_title
HAVING damaged_lines > 0
