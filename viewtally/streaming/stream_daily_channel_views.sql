SELECT list_day, channel AS channel_title,
       count(*) AS reading_count, coalesce(sum(views), 0)::BIGINT AS total_views
FROM distinct_readings
WHERE received_at <= captured_at + INTERVAL 48 HOUR
GROUP BY list_day, channel
