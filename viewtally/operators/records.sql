-- Export lines as given and as the reports see them. DuckDB lists count from 1.
split_lines AS (
    SELECT *, regexp_extract_all(',' || value, ',((?:[^,"]|"[^"]*"?)*)', 1) AS raw
    FROM export_lines
),
given_lines AS (
    SELECT *,
           [regexp_replace(replace(f, '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
            FOR f IN raw] AS vals
    FROM split_lines
),
typed_lines AS (
    SELECT *,
           [try_cast(nullif(regexp_extract(v, '^[+-]?[0-9]+$'), '') AS BIGINT)
            FOR v IN vals] AS ints,
           CASE WHEN regexp_matches(vals[6], '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND vals[6] >= '1900'
                THEN try_cast(left(vals[6], 10) AS DATE) END AS real_date
    FROM given_lines
),
normalized_lines AS (
    SELECT file_id, line_no,
           CASE WHEN starts_with(value, 'video_id,') OR len(raw) < 6 THEN value
                ELSE array_to_string(raw[1:5] || [left(raw[6], 10)] || raw[7:], ',') END AS value
    FROM split_lines
),
normalized_values AS (
    SELECT file_id, line_no, value,
           len(vals) AS field_count,
           vals[1] AS video_id,
           coalesce(vals[4], 'UNKNOWN') AS channel_title,
           nullif(regexp_extract(vals[6], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'), '') AS publish_date,
           try_cast(nullif(regexp_extract(vals[8], '^[+-]?[0-9]+$'), '') AS BIGINT) AS stated_views
    FROM (
        SELECT *,
               [regexp_replace(replace(f, '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
                FOR f IN regexp_extract_all(',' || value, ',((?:[^,"]|"[^"]*"?)*)', 1)] AS vals
        FROM normalized_lines
    )
),
report_values AS (
    SELECT *,
           coalesce(stated_views, 0) AS views,
           CASE WHEN publish_date >= '1900' THEN try_cast(publish_date AS DATE) END AS real_date
    FROM normalized_values
    WHERE value <> (SELECT value FROM normalized_lines ORDER BY file_id, line_no LIMIT 1)
),
channel_ranking AS (
    SELECT channel_title, sum(views)::BIGINT AS total_views,
           row_number() OVER (ORDER BY sum(views) DESC, channel_title) AS rank
    FROM report_values
    GROUP BY channel_title
),
date_ranking AS (
    SELECT publish_date, count(*) AS video_count,
           row_number() OVER (ORDER BY count(*) DESC, publish_date) AS rank
    FROM report_values
    WHERE publish_date IS NOT NULL
    GROUP BY publish_date
)
