WITH days AS (
    SELECT video_id, market, list_day, max(views) FILTER (views >= 0) AS views,
           list_day - 1 IS DISTINCT FROM
               lag(list_day) OVER (PARTITION BY video_id, market ORDER BY list_day) AS starts_streak
    FROM listings
    GROUP BY video_id, market, list_day
), streak_days AS (
    SELECT *,
           max(list_day) FILTER (starts_streak)
               OVER (PARTITION BY video_id, market ORDER BY list_day) AS first_day
    FROM days
)
SELECT video_id, market, first_day, max(list_day) AS last_day,
       count(*)::INT AS day_count, max(views) AS peak_views
FROM streak_days
GROUP BY ALL
