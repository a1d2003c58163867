-- Every well-formed line, whatever else its file holds.
SELECT * EXCLUDE (line_text, reason) FROM $checked_lines WHERE reason IS NULL
