SELECT CASE WHEN publish_date IS NOT NULL THEN 'day'
            WHEN publish_month IS NOT NULL THEN 'month'
            WHEN publish_year IS NOT NULL THEN 'year'
            ELSE 'all' END AS level,
       coalesce(publish_date, publish_month, publish_year, 'all') AS period,
       count(*) AS line_count,
       count(DISTINCT nullif(video_id, '')) AS video_count,
       count(DISTINCT channel_title) AS channel_count,
       sum(views)::BIGINT AS total_views
FROM (
    SELECT *, left(publish_date, 7) AS publish_month, left(publish_date, 4) AS publish_year
    FROM report_values
    WHERE publish_date IS NOT NULL
)
GROUP BY ROLLUP (publish_year, publish_month, publish_date)
HAVING line_count > 0
