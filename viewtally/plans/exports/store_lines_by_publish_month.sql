SELECT coalesce(left(publish_date, 7), 'undated') AS publish_month,
       count(*) AS line_count, sum(views)::BIGINT AS total_views
FROM report_values
GROUP BY ALL
