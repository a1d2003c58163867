-- Merging in every load gives what a rebuild from all events would.
WITH delivery_log AS $log_and_feed
SELECT * FROM $delivery_statistics
