SELECT video_id, list_day, views,
       (list_day - lag(list_day) OVER days)::INT AS days_elapsed,
       views - lag(views) OVER days AS gain
FROM (SELECT video_id, list_day, max(views) AS views FROM countable_readings GROUP BY ALL)
WINDOW days AS (PARTITION BY video_id ORDER BY list_day)
