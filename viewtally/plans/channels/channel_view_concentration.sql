WITH videos AS (
    SELECT coalesce(market, 'UNKNOWN') AS market, channel, views
    FROM countable_readings
    QUALIFY row_number() OVER (PARTITION BY coalesce(market, 'UNKNOWN'), video_id
                               ORDER BY captured_at DESC, snapshot_id DESC) = 1
), totals AS (
    SELECT market, channel, sum(views) AS views FROM videos GROUP BY ALL
), ranked AS (
    SELECT *,
           row_number() OVER largest_first AS rank,
           sum(views) OVER largest_first AS held,
           count(*) OVER (PARTITION BY market) AS n,
           sum(views) OVER (PARTITION BY market) AS total
    FROM totals
    WINDOW largest_first AS (PARTITION BY market ORDER BY views DESC, channel)
)
SELECT market, n AS channel_count, total::BIGINT AS total_views,
       sum(views) FILTER (rank <= 10) / total AS top_ten_share,
       min(rank) FILTER (2 * held >= total) AS channels_for_half,
       sum((n + 1 - 2 * rank) * views) / (n * total) AS gini
FROM ranked
WHERE total > 0
GROUP BY market, n, total
