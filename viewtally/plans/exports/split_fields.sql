SELECT *, replace(raw_field, '"', '') AS bare_field
FROM (
    SELECT file_id, line_no, unnest(range(len(raw)))::INT AS position, unnest(raw) AS raw_field
    FROM split_lines
)
