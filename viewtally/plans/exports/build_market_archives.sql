WITH latest_deliveries AS (
    SELECT * FROM export_files
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY delivered_at DESC, file_id DESC) = 1
), usable AS (
    SELECT coalesce(market, 'UNKNOWN') AS market, vals[1] AS video_id,
           try_cast('20' || vals[2][1:2] || '-' || vals[2][7:8] || '-' || vals[2][4:5] AS DATE)
               AS list_day,
           delivered_at, file_id, line_no, value
    FROM typed_lines JOIN latest_deliveries USING (file_id)
    WHERE vals[1] <> '' AND ints[8] >= 0 AND list_day IS NOT NULL
      AND regexp_full_match(vals[2], '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
)
SELECT market, list_day, video_id, file_id, line_no, value,
       count(*) OVER (PARTITION BY market, list_day, video_id) AS line_count
FROM usable
QUALIFY row_number() OVER (PARTITION BY market, list_day, video_id
                           ORDER BY delivered_at DESC, file_id DESC, line_no DESC) = 1
