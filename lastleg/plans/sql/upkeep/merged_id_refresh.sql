-- Both summaries once every id has the commonest of its spellings.
WITH delivery_log AS $respelt_log
SELECT * FROM $both_summaries
