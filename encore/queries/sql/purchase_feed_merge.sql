-- The purchases after each ticket's newest accepted feed row has replaced its stored rows.
WITH winners AS (
    SELECT org_mnemonic, ticket_id, event_id, external_link_id, price, transaction_datetime, feed_id
    FROM purchase_feed_parse
    WHERE verdict = 'ok'
    QUALIFY feed_id = max(feed_id) OVER (PARTITION BY org_mnemonic, ticket_id)
)
SELECT * FROM winners
UNION ALL
SELECT org_mnemonic, ticket_id, event_id, external_link_id, if(isnan(price), NULL, price), transaction_datetime, NULL
FROM ticket_purchaser
ANTI JOIN winners USING (org_mnemonic, ticket_id)
