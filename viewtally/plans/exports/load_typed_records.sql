SELECT file_id, line_no,
       vals[1] AS video_id,
       CASE WHEN regexp_full_match(vals[2], '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
            THEN try_cast('20' || vals[2][1:2] || '-' || vals[2][7:8] || '-' || vals[2][4:5]
                          AS DATE) END AS trending_date,
       nullif(vals[3], '') AS title,
       nullif(vals[4], '') AS channel_title,
       ints[5] AS category_id,
       real_date AS publish_date,
       nullif(vals[7], '') AS tags,
       ints[8] AS views,
       ints[9] AS likes,
       ints[10] AS dislikes,
       ints[11] AS comment_count,
       nullif(vals[12], '') AS thumbnail_link,
       CASE lower(vals[13]) WHEN 'true' THEN true WHEN 'false' THEN false END AS comments_disabled,
       CASE lower(vals[14]) WHEN 'true' THEN true WHEN 'false' THEN false END AS ratings_disabled,
       CASE lower(vals[15]) WHEN 'true' THEN true WHEN 'false' THEN false END AS video_removed,
       nullif(vals[16], '') AS description
FROM typed_lines
WHERE vals[1] NOT IN ('', 'video_id') AND real_date IS NOT NULL AND ints[8] >= 0
