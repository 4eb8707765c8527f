-- Spend, tickets, lead time and first purchase per customer and season.
SELECT
    org_mnemonic, external_link_id, season,
    coalesce(sum(price), 0) AS price,
    count(price) AS tickets_bought,
    avg(purchase_days) AS purchase_days,
    avg(price) AS average_ticket_price,
    min(transaction_datetime) AS date_purchased
FROM subscription_purchases
GROUP BY ALL
