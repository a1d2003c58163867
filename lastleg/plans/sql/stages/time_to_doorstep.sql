-- From pickup to the doorstep.
SELECT * FROM $stage_metrics WHERE stage_type = 'DOORSTEP'
