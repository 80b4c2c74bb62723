WITH totals AS (
    SELECT date_trunc('month', list_day)::DATE AS list_month, channel AS channel_title,
           coalesce(sum(views), 0)::BIGINT AS total_views
    FROM distinct_readings
    GROUP BY 1, 2
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY list_month ORDER BY total_views DESC, channel_title)
               AS rank
    FROM totals
)
SELECT later.list_month, later.rank::INT AS rank, later.channel_title, later.total_views,
       earlier.rank AS previous_rank, earlier.total_views AS previous_views
FROM ranked later
LEFT JOIN ranked earlier
    ON earlier.channel_title = later.channel_title
   AND earlier.list_month + INTERVAL 1 MONTH = later.list_month
WHERE later.rank <= 10
