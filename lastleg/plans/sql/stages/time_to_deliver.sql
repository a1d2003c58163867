-- From first pending to delivery.
SELECT * FROM $stage_metrics WHERE stage_type = 'DELIVER'
