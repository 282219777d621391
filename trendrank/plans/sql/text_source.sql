SELECT file_name, line_text FROM action_lines
