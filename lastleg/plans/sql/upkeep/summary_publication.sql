-- Both summaries of all events, with nothing left of an earlier publication.
WITH delivery_log AS $log_and_feed
SELECT * FROM $both_summaries
