WITH listed AS (
    SELECT DISTINCT coalesce(market, 'UNKNOWN') AS market,
           try_cast('20' || vals[2][1:2] || '-' || vals[2][7:8] || '-' || vals[2][4:5] AS DATE)
               AS day
    FROM given_lines LEFT JOIN export_files USING (file_id)
    WHERE regexp_full_match(vals[2], '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
)
SELECT market, day + 1 AS first_day,
       lead(day) OVER (PARTITION BY market ORDER BY day) - 1 AS last_day,
       (last_day - day)::INT AS day_count, market <> 'UNKNOWN' AS can_be_asked
FROM listed
WHERE day IS NOT NULL
QUALIFY day_count > 0
