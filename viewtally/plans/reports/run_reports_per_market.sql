WITH in_markets AS (
    SELECT normalized_values.*, coalesce(stated_views, 0) AS views,
           coalesce(market, 'UNKNOWN') AS market
    FROM normalized_values LEFT JOIN export_files USING (file_id)
), records AS (
    SELECT * FROM in_markets
    QUALIFY value <> first_value(value) OVER (PARTITION BY market ORDER BY file_id, line_no)
), totals AS (
    SELECT market, 'channels' AS report, channel_title AS report_key, sum(views)::BIGINT AS total
    FROM records GROUP BY ALL
    UNION ALL
    SELECT market, 'dates', publish_date, count(*)
    FROM records WHERE publish_date IS NOT NULL GROUP BY ALL
)
SELECT market, report,
       row_number() OVER (PARTITION BY market, report ORDER BY total DESC, report_key)::INT AS rank,
       report_key, total
FROM totals
QUALIFY rank <= 10
