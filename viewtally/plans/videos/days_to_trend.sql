WITH lags AS (
    SELECT *, (list_day - try_cast(left(trimmed_time, 10) AS DATE))::INT AS lag_days
    FROM listings
    WHERE regexp_matches(trimmed_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND trimmed_time >= '1900'
), firsts AS (
    SELECT market, lag_days FROM lags
    WHERE lag_days IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id, market ORDER BY captured_at, snapshot_id) = 1
)
SELECT DISTINCT market, lag_days,
       count(*) OVER (PARTITION BY market, lag_days) AS video_count,
       cume_dist() OVER (PARTITION BY market ORDER BY lag_days) AS cumulative_share
FROM firsts
