-- A second refresh leaves what one refresh of the latest events would.
WITH delivery_log AS $log_and_feed
SELECT * FROM $requestor_statistics
