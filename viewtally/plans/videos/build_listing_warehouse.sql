WITH daily AS (
    SELECT market, date_trunc('month', list_day)::DATE AS list_month, video_id, channel,
           coalesce(category_name, 'UNKNOWN') AS category_name
    FROM listings LEFT JOIN video_categories USING (category_id)
    QUALIFY row_number() OVER (PARTITION BY video_id, market, list_day
                               ORDER BY captured_at DESC, snapshot_id DESC) = 1
)
SELECT market, list_month, category_name, count(*) AS listing_count,
       count(DISTINCT video_id) AS video_count, count(DISTINCT channel) AS channel_count,
       count(*) / sum(count(*)) OVER (PARTITION BY market, list_month) AS listing_share
FROM daily
GROUP BY market, list_month, category_name
