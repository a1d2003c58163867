-- The mean stage times of the partner summary.
SELECT pin_code, partner_id, month_of_order, year_of_order, COLUMNS('^time_to_') FROM $delivery_statistics
