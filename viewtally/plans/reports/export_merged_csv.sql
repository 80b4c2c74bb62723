SELECT row_number() OVER (ORDER BY file_id, line_no) AS position, value FROM normalized_lines
