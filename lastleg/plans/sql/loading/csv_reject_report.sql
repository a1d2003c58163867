-- Each line that would stop a load.
SELECT file_name, line_no, reason, line_text FROM $checked_lines WHERE reason IS NOT NULL
