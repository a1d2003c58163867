-- The exports whose records are those of an export with an earlier name.
SELECT file_name, min(file_name) OVER (PARTITION BY content) AS same_as, len(content) AS records
FROM (SELECT file_name, list(line_text ORDER BY line_text) AS content FROM upload_lines WHERE line_no <> 1 GROUP BY ALL)
QUALIFY file_name <> same_as
