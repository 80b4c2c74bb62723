WITH days AS (
    SELECT channel_title, real_date,
           real_date - lag(real_date) OVER (PARTITION BY channel_title ORDER BY real_date) AS gap
    FROM report_values
    WHERE real_date IS NOT NULL
    GROUP BY channel_title, real_date
)
SELECT channel_title, count(*) AS publish_days,
       min(real_date) AS first_date, max(real_date) AS last_date,
       median(gap)::DOUBLE AS median_gap, max(gap)::INT AS longest_gap
FROM days
GROUP BY channel_title
