SELECT 'task2_top_channels' AS report, rank::INT AS position,
       '("' || channel_title || '",' || total_views || ')' AS report_line
FROM channel_ranking
WHERE rank <= 10
UNION ALL
SELECT 'task3_videos_by_date', rank::INT, '(' || publish_date || ', ' || video_count || ')'
FROM date_ranking
WHERE rank <= 10
