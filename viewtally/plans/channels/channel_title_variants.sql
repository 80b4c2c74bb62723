WITH spellings AS (
    SELECT channel_title, count(*) AS line_count, sum(views)::BIGINT AS views
    FROM report_values
    GROUP BY channel_title
)
SELECT trim(regexp_replace(lower(channel_title), '[\x00-\x20\x{A0}]+', ' ', 'g'), ' ')
           AS folded_title,
       count(*) AS spelling_count,
       first(channel_title ORDER BY line_count DESC, channel_title) AS main_title,
       first(views ORDER BY line_count DESC, channel_title) AS main_views,
       sum(views)::BIGINT AS total_views
FROM spellings
GROUP BY folded_title
HAVING spelling_count > 1
