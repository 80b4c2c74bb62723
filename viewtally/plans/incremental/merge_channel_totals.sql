SELECT channel_title, sum(views)::BIGINT AS total_views,
       count(*) AS line_count, count(DISTINCT file_id) AS file_count
FROM report_values
GROUP BY channel_title
