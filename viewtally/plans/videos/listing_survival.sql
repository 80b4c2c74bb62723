WITH ranked AS (
    SELECT *,
           dense_rank() OVER (PARTITION BY video_id, market ORDER BY list_day) AS nth_day,
           min(list_day) OVER (PARTITION BY video_id, market) AS first_day,
           max(list_day) OVER (PARTITION BY market) AS horizon
    FROM listings
), spells AS (
    SELECT max(nth_day)::INT AS day_count, bool_or(list_day = horizon) AS is_open,
           first(category_id ORDER BY captured_at, snapshot_id) AS category_id
    FROM ranked
    WHERE list_day - first_day = nth_day - 1
    GROUP BY video_id, market
), lengths AS (
    SELECT coalesce(category_name, 'UNKNOWN') AS name, day_count,
           sum(count(*)) OVER (PARTITION BY name ORDER BY day_count DESC)::BIGINT AS at_risk,
           count(*) FILTER (NOT is_open) AS ended, count(*) FILTER (is_open) AS censored
    FROM spells LEFT JOIN video_categories USING (category_id)
    GROUP BY name, day_count
)
SELECT name AS category_name, day_count, at_risk, ended, censored,
       product(1 - ended / at_risk) OVER (PARTITION BY name ORDER BY day_count) AS survival
FROM lengths
