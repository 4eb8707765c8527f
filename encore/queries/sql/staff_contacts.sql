-- Dated notes on known customers, with whether the contact got through.
SELECT *, coalesce(
    touchpoint_type IN ('EMAIL_CONNECTED', 'INBOUND_CALL', 'OUTBOUND_CALL_CONNECTED', 'APPOINTMENT', 'FACE_TO_FACE'),
    false
) AS connected
FROM touchpoints
WHERE external_link_id IS NOT NULL AND create_datetime IS NOT NULL
