WITH latest_deliveries AS (
    SELECT file_id FROM export_files
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY delivered_at DESC, file_id DESC) = 1
)
SELECT publish_date, count(*) AS video_count
FROM report_values JOIN latest_deliveries USING (file_id)
WHERE publish_date IS NOT NULL
GROUP BY publish_date
