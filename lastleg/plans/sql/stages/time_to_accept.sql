-- From first pending to acceptance.
SELECT * FROM $stage_metrics WHERE stage_type = 'ACCEPT'
