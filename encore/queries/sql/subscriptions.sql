-- Ticket history rows priced as a subscription.
SELECT * FROM ticket_history WHERE price_code = 'Subscription'
