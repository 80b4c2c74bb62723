WITH moments AS (
    SELECT video_id, captured_at, trimmed_title AS title, trimmed_channel AS channel_title
    FROM distinct_readings
    WHERE video_id IS NOT NULL AND trimmed_title IS NOT NULL AND trimmed_channel IS NOT NULL
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY video_id, captured_at)
), starts AS (
    SELECT * FROM moments
    QUALIFY [title, channel_title] IS DISTINCT FROM
            lag([title, channel_title]) OVER (PARTITION BY video_id ORDER BY captured_at)
)
SELECT video_id, (row_number() OVER history)::INT AS version, title, channel_title,
       captured_at AS valid_from, lead(captured_at) OVER history AS valid_to
FROM starts
WINDOW history AS (PARTITION BY video_id ORDER BY captured_at)
