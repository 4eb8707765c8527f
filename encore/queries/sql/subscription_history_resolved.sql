-- Subscription transactions, once per identity of their account.
SELECT
    org_mnemonic, ticket_id, customer_id, external_link_id, event_id, status, transaction_datetime,
    CAST(year(transaction_datetime) AS INTEGER) AS transaction_datetime_year,
    ticket_id || '_' || customer_id AS ticket_id_customer_id
FROM subscriptions
LEFT JOIN account_identities USING (customer_id)
