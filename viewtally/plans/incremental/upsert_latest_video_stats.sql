SELECT video_id, snapshot_id, captured_at, first_captured_at,
       market, title, channel_title, publish_time, views
FROM latest_videos
JOIN (
    SELECT video_id, min(captured_at) AS first_captured_at FROM countable_readings GROUP BY ALL
) USING (video_id)
