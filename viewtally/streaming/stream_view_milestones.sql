SELECT video_id, milestone, snapshot_id, received_at, views
FROM (SELECT *, unnest([100000, 1000000, 10000000])::BIGINT AS milestone FROM distinct_readings)
WHERE video_id IS NOT NULL AND views >= milestone
QUALIFY row_number() OVER (PARTITION BY video_id, milestone ORDER BY received_at, snapshot_id) = 1
