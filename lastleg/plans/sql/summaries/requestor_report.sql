-- The columns of the requestor summary that go into reports.
SELECT * EXCLUDE (total_delivery_failed) FROM $requestor_statistics
