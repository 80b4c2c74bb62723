SELECT channel AS channel_title,
       row_number() OVER (PARTITION BY channel ORDER BY views DESC, video_id)::INT AS rank,
       video_id, title, views
FROM latest_videos
QUALIFY rank <= 10
