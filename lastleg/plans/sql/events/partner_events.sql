-- The events that name a partner. Spaces count as a name.
SELECT * FROM $event_scan WHERE length(partner_id) > 0
