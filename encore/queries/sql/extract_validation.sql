-- The rows of each fact table by verdict. A delivery number above 1 marks a repeat.
SELECT
    table_name,
    org_mnemonic,
    CASE
        WHEN who IS NULL THEN 'no_customer'
        WHEN moment IS NULL THEN 'no_time'
        WHEN id IS NULL THEN 'no_id'
        WHEN delivery > 1 THEN 'repeated'
        ELSE 'ok'
    END AS verdict,
    count(*) AS row_count
FROM (
    SELECT
        'ticket_purchaser' AS table_name, org_mnemonic, external_link_id AS who, transaction_datetime AS moment,
        ticket_id AS id,
        row_number() OVER (
            PARTITION BY org_mnemonic, external_link_id, transaction_datetime, ticket_id, event_id,
                if(isnan(price), NULL, price)
        ) AS delivery
    FROM ticket_purchaser
    UNION ALL
    SELECT 'ticket_history', org_mnemonic, customer_id, transaction_datetime, ticket_id, row_number() OVER (
        PARTITION BY org_mnemonic, customer_id, transaction_datetime, ticket_id, event_id, price_code, status
    )
    FROM ticket_history
    UNION ALL
    SELECT 'mobile_comms', org_mnemonic, external_link_id, datetime, communication_id, row_number() OVER (
        PARTITION BY org_mnemonic, external_link_id, datetime, communication_id, status
    )
    FROM mobile_comms
    UNION ALL
    SELECT 'donor', org_mnemonic, external_link_id, received_date, '', row_number() OVER (
        PARTITION BY org_mnemonic, external_link_id, received_date,
            if(isnan(payment_amount), NULL, payment_amount), if(isnan(pledge_amount), NULL, pledge_amount)
    )
    FROM donor
    UNION ALL
    SELECT 'touchpoints', org_mnemonic, external_link_id, create_datetime, note_id, row_number() OVER (
        PARTITION BY org_mnemonic, external_link_id, create_datetime, note_id, touchpoint_type, note_text
    )
    FROM touchpoints
)
GROUP BY ALL
