WITH delays AS (
    SELECT coalesce(market, 'UNKNOWN') AS market,
           greatest(ceil(epoch(received_at - captured_at) / 3600), 0)::BIGINT AS delay_hours
    FROM distinct_readings
)
SELECT DISTINCT market, delay_hours,
       count(*) OVER (PARTITION BY market, delay_hours) AS reading_count,
       cume_dist() OVER (PARTITION BY market ORDER BY delay_hours) AS cumulative_share
FROM delays
