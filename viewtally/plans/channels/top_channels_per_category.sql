WITH totals AS (
    SELECT coalesce(category_name, 'UNKNOWN') AS category_name, channel AS channel_title,
           sum(views)::BIGINT AS total_views
    FROM latest_videos LEFT JOIN video_categories USING (category_id)
    GROUP BY 1, 2
)
SELECT category_name,
       row_number() OVER (category ORDER BY total_views DESC, channel_title)::INT AS rank,
       channel_title, total_views,
       total_views / nullif(sum(total_views) OVER category, 0) AS view_share
FROM totals
WINDOW category AS (PARTITION BY category_name)
QUALIFY rank <= 10
