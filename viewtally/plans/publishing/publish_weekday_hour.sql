WITH parts AS (
    SELECT views,
           regexp_extract(
               trimmed_time,
               '^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-5][0-9]:[0-5][0-9])(?:\.[0-9]{1,6})?'
                   || '(?:Z|([+-])([0-9]{2}):([0-5][0-9]))$',
               ['day', 'clock', 'sign', 'hours', 'minutes']) AS t
    FROM latest_videos
), offsets AS (
    SELECT *, coalesce(try_cast(t.hours AS INT) * 60 + try_cast(t.minutes AS INT), 0) AS shift
    FROM parts
    WHERE t.day >= '1900' AND t.clock < '24'
), published AS (
    SELECT views,
           try_cast(t.day || ' ' || t.clock AS TIMESTAMP)
               + to_minutes(CASE t.sign WHEN '-' THEN shift ELSE -shift END) AS utc
    FROM offsets
    WHERE shift <= 18 * 60
)
SELECT (slot // 24 + 1)::INT AS weekday, (slot % 24)::INT AS publish_hour,
       count(utc) AS video_count, avg(views) AS mean_views
FROM range(168) week(slot) LEFT JOIN published ON slot = (isodow(utc) - 1) * 24 + hour(utc)
GROUP BY slot
