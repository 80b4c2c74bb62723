SELECT position,
       count(*) AS line_count,
       count(*) FILTER (val = '') AS empty_count,
       count(number) AS integer_count,
       count(DISTINCT val) AS distinct_count,
       max(length(val))::INT AS max_length
FROM (
    SELECT unnest(range(len(vals)))::INT AS position, unnest(vals) AS val, unnest(ints) AS number
    FROM typed_lines
    WHERE NOT starts_with(value, 'video_id,')
)
GROUP BY position
