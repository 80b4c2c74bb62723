SELECT file_id, line_no,
       CASE WHEN len(string_split(raw[6], '"')) % 2 = 1
                 AND regexp_matches(vals[6], '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN array_to_string(raw[1:5] || [left(vals[6], 10)] || raw[7:], ',')
            ELSE value END AS value
FROM given_lines
