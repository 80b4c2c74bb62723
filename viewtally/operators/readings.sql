-- The live feed, with timestamps in UTC.
readings AS (
    SELECT * REPLACE (make_timestamp(epoch_us(captured_at)) AS captured_at,
                      make_timestamp(epoch_us(received_at)) AS received_at),
           make_timestamp(epoch_us(captured_at))::DATE AS list_day,
           regexp_replace(title, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed_title,
           regexp_replace(publish_time, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed_time,
           regexp_replace(channel_title, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed_channel,
           coalesce(trimmed_channel, 'UNKNOWN') AS channel
    FROM video_snapshots
),
distinct_readings AS (
    SELECT DISTINCT * FROM readings
),
countable_readings AS (
    SELECT * FROM distinct_readings WHERE video_id IS NOT NULL AND views >= 0
),
listings AS (
    SELECT * FROM distinct_readings WHERE video_id IS NOT NULL AND market IS NOT NULL
),
latest_videos AS (
    SELECT * FROM countable_readings
    QUALIFY row_number() OVER (PARTITION BY video_id
                               ORDER BY captured_at DESC, snapshot_id DESC) = 1
)
