WITH channels AS (
    SELECT channel AS channel_title, count(*) AS video_count,
           sum(views)::BIGINT AS latest_views, sum(all_views)::BIGINT AS summed_views
    FROM latest_videos
    JOIN (SELECT video_id, sum(views) AS all_views FROM countable_readings GROUP BY ALL)
        USING (video_id)
    GROUP BY channel
)
SELECT row_number() OVER (ORDER BY latest_views DESC, channel_title)::INT AS rank, *
FROM channels
QUALIFY rank <= 10
