-- Every record of every export: the event on a good line, or else the line as sent and why it is bad.
SELECT * EXCLUDE (line_text), NULL::VARCHAR AS line_text FROM $checked_lines WHERE reason IS NULL
UNION ALL BY NAME
SELECT * FROM $csv_reject_report
