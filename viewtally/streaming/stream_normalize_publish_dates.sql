SELECT file_id, line_no, value FROM normalized_lines
