SELECT file_id, line_no, field_count::INT AS field_count, channel_title, views, publish_date
FROM report_values
