WITH marked AS (
    SELECT *, coalesce(line_no = min(line_no) OVER (PARTITION BY file_id)
                       OR vals[1] = 'video_id'
                       OR regexp_full_match(vals[2], '[0-9]{2}\.[0-9]{2}\.[0-9]{2}'), false) AS opens
    FROM given_lines
), owned AS (
    SELECT *, arg_max(vals[1], line_no) FILTER (opens) OVER (PARTITION BY file_id ORDER BY line_no)
                  AS video_id
    FROM marked
), judged AS (
    SELECT *, video_id IN (
        SELECT vals[1] FROM marked
        WHERE opens AND len(vals) = 16 AND vals[1] <> '' AND lower(vals[15]) = 'true'
    ) AS erased
    FROM owned
)
SELECT file_id, count(*) FILTER (NOT erased) AS kept_lines,
       coalesce(sum(length(value)) FILTER (NOT erased), 0)::BIGINT AS kept_chars,
       count(*) FILTER (erased) AS erased_lines,
       count(*) FILTER (erased AND opens) AS erased_records,
       count(DISTINCT video_id) FILTER (erased) AS erased_videos
FROM judged
GROUP BY file_id
