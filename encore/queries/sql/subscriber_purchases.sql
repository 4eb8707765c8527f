-- Known customers' purchases of subscription tickets, of any product line.
SELECT * REPLACE (if(isnan(price), NULL, price) AS price)
FROM ticket_purchaser
SEMI JOIN subscriptions USING (org_mnemonic, ticket_id)
WHERE external_link_id IS NOT NULL
