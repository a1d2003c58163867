-- Every event, with the known status that it spells when case and accents are ignored.
SELECT e.*, known.status
FROM delivery_log e
LEFT JOIN (
    SELECT unnest([
        'PendingAssignment', 'Accepted', 'HeadingforPickup', 'ArrivedatPickup', 'PickedUp', 'OutforDelivery',
        'ArrivedatDoorStep', 'Delivered', 'Dropped', 'DelayedatPickup', 'DeliveryFailed', 'ReturningtoStore',
        'Returned', 'Cancelled'
    ]) AS status
) known ON lower(strip_accents(e.order_status)) = lower(known.status)
