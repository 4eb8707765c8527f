-- The purchase feed with typed prices and times, and a verdict per row.
WITH stripped AS (
    SELECT
        * EXCLUDE (price, transaction_datetime),
        nullif(trim(price, ' '), '') AS price_text,
        nullif(trim(transaction_datetime, ' '), '') AS time_text
    FROM purchase_feed
), typed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(price_text, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(price_text AS DOUBLE) END AS price,
        CASE
            WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?')
                AND time_text[1:4] > '0000' AND time_text[12:13] < '24' AND time_text[18:19] < '60'
            THEN TRY_CAST(time_text AS TIMESTAMP)
        END AS transaction_datetime
    FROM stripped
)
SELECT
    feed_id, org_mnemonic, ticket_id, event_id, external_link_id, price, transaction_datetime,
    CASE
        WHEN coalesce(ticket_id, '') = '' THEN 'no_ticket'
        WHEN time_text IS NOT NULL AND transaction_datetime IS NULL THEN 'bad_time'
        WHEN price_text IS NOT NULL AND price IS NULL THEN 'bad_price'
        ELSE 'ok'
    END AS verdict
FROM typed
