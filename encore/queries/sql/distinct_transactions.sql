-- Ticket transactions without their redeliveries.
SELECT DISTINCT org_mnemonic, ticket_id, customer_id, event_id, price_code, status, transaction_datetime
FROM ticket_history
