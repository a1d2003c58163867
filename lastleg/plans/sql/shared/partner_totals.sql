-- The order and status totals of the partner summary, over the caller's `counted` rows.
SELECT
    pin_code,
    partner_id,
    month_of_order,
    year_of_order,
    count(DISTINCT order_id)::INT AS total_orders,
    count(*) FILTER (status = 'PendingAssignment')::INT AS total_pending_assignment,
    count(*) FILTER (status = 'Accepted')::INT AS total_accepted,
    count(*) FILTER (status = 'HeadingforPickup')::INT AS total_heading_for_pickup,
    count(*) FILTER (status = 'ArrivedatPickup')::INT AS total_arrived_at_pickup,
    count(*) FILTER (status = 'PickedUp')::INT AS total_picked_up,
    count(*) FILTER (status = 'OutforDelivery')::INT AS total_out_for_delivery,
    count(*) FILTER (status = 'ArrivedatDoorStep')::INT AS total_arrived_at_doorstep,
    count(*) FILTER (status = 'Delivered')::INT AS total_delivered,
    count(*) FILTER (status = 'Dropped')::INT AS total_dropped,
    count(*) FILTER (status = 'DelayedatPickup')::INT AS total_delayed_at_pickup,
    count(*) FILTER (status = 'DeliveryFailed')::INT AS total_delivery_failed,
    count(*) FILTER (status = 'ReturningtoStore')::INT AS total_returning_to_store,
    count(*) FILTER (status = 'Returned')::INT AS total_returned,
    count(*) FILTER (status = 'Cancelled')::INT AS total_cancelled
FROM counted
GROUP BY ALL
