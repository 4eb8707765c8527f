-- The product line's subscription purchases with their season and lead time.
SELECT
    org_mnemonic, external_link_id, ticket_id, event_id, season, start_datetime, transaction_datetime, price,
    CAST(floor((epoch_us(start_datetime) - epoch_us(transaction_datetime)) / 86400e6) AS INTEGER) AS purchase_days
FROM subscriber_purchases
JOIN product_performances USING (org_mnemonic, event_id)
