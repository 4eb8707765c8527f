-- Scans of a subscription ticket under the account that holds it.
SELECT org_mnemonic, ticket_id, customer_id, external_link_id, event_id, transaction_datetime
FROM ticket_history
SEMI JOIN subscriptions USING (org_mnemonic, ticket_id, customer_id)
LEFT JOIN account_identities USING (customer_id)
WHERE status = 'SCANNED'
