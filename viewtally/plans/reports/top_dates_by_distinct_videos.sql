WITH counts AS (
    SELECT publish_date, count(DISTINCT nullif(video_id, '')) AS video_count, count(*) AS line_count
    FROM report_values
    WHERE publish_date IS NOT NULL
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY video_count DESC, publish_date)::INT AS rank, *
FROM counts
QUALIFY rank <= 10
