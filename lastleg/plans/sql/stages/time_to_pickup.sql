-- From acceptance to pickup.
SELECT * FROM $stage_metrics WHERE stage_type = 'PICKUP'
