SELECT line_id, file_name, cause, line_text FROM csv_lines WHERE cause IS NOT NULL
