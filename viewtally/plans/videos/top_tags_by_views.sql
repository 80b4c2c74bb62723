WITH video_tags AS (
    SELECT DISTINCT video_id, views,
           lower(regexp_replace(replace(piece, '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))
               AS tag
    FROM (SELECT video_id, views, unnest(string_split(tags, '|')) AS piece FROM latest_videos)
)
SELECT row_number() OVER (ORDER BY sum(views) DESC, tag)::INT AS rank,
       tag, count(*) AS video_count, sum(views)::BIGINT AS total_views
FROM video_tags
WHERE tag NOT IN ('', '[none]')
GROUP BY tag
QUALIFY rank <= 100
