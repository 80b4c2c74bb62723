SELECT file_id, line_no, concat(raw[1], ',', raw[4], ',', raw[6], ',', raw[8]) AS value
FROM split_lines
