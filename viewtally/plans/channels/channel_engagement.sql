SELECT channel AS channel_title, count(*) AS video_count, sum(views)::BIGINT AS total_views,
       median(views::DOUBLE) AS median_views,
       sum(likes) FILTER (likes >= 0) / nullif(sum(views) FILTER (likes >= 0), 0) AS like_rate,
       sum(dislikes) FILTER (dislikes >= 0) / nullif(sum(views) FILTER (dislikes >= 0), 0)
           AS dislike_rate,
       sum(comment_count) FILTER (comment_count >= 0)
           / nullif(sum(views) FILTER (comment_count >= 0), 0) AS comment_rate
FROM latest_videos
GROUP BY channel
