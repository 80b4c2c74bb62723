SELECT value FROM normalized_lines
