WITH counts AS (
    SELECT real_date AS publish_date, count(*) AS lines
    FROM report_values
    WHERE real_date IS NOT NULL
    GROUP BY real_date
), days AS (
    SELECT unnest(generate_series(min(publish_date), max(publish_date), INTERVAL 1 DAY))::DATE
               AS publish_date
    FROM counts
)
SELECT publish_date, coalesce(lines, 0) AS line_count,
       sum(coalesce(lines, 0)) OVER (ORDER BY publish_date ROWS 6 PRECEDING)::BIGINT AS week_count,
       sum(lines) OVER (ORDER BY publish_date)::BIGINT AS running_count
FROM days LEFT JOIN counts USING (publish_date)
