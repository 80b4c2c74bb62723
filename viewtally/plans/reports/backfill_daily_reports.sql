WITH deliveries AS (
    SELECT *, make_timestamp(epoch_us(delivered_at))::DATE AS day FROM export_files
), counting AS (
    SELECT report_day, file_id
    FROM (SELECT DISTINCT day AS report_day FROM deliveries) JOIN deliveries ON day <= report_day
    QUALIFY row_number() OVER (PARTITION BY report_day, file_name
                               ORDER BY delivered_at DESC, file_id DESC) = 1
), totals AS (
    SELECT report_day, 'channels' AS report, channel_title AS report_key, sum(views) AS amount
    FROM counting JOIN report_values USING (file_id)
    GROUP BY ALL
    UNION ALL
    SELECT report_day, 'dates', publish_date, count(*)
    FROM counting JOIN report_values USING (file_id)
    WHERE publish_date IS NOT NULL
    GROUP BY ALL
)
SELECT report_day, report,
       row_number() OVER (PARTITION BY report_day, report ORDER BY amount DESC, report_key)::INT
           AS rank,
       report_key, amount::BIGINT AS total
FROM totals
QUALIFY rank <= 10
