WITH legacy_values AS (
    SELECT *,
           [regexp_replace(replace(f, '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
            FOR f IN regexp_extract_all(',' || value, ',((?:[^,"]|"[^"]*"?)*)', 1)] AS vals
    FROM legacy_lines
), headers AS (
    SELECT legacy_file_id, value AS header,
           [lower(regexp_extract(name, '^[A-Za-z_]+$')) FOR name IN vals] AS names
    FROM legacy_values
    QUALIFY line_no = min(line_no) OVER (PARTITION BY legacy_file_id)
)
SELECT legacy_file_id, line_no,
       vals[list_position(names, 'video_id')] AS video_id,
       coalesce(vals[list_position(names, 'channel_title')], 'UNKNOWN') AS channel_title,
       nullif(regexp_extract(vals[list_position(names, 'publish_time')],
                             '^[0-9]{4}-[0-9]{2}-[0-9]{2}'), '') AS publish_date,
       coalesce(try_cast(nullif(regexp_extract(vals[list_position(names, 'views')],
                                               '^[+-]?[0-9]+$'), '') AS BIGINT), 0) AS views
FROM legacy_values JOIN headers USING (legacy_file_id)
WHERE value <> header
  AND list_has_all(names, ['video_id', 'channel_title', 'publish_time', 'views'])
