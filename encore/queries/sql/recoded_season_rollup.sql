-- Season spend in both product lines, with the categories recoded first.
SELECT
    org_mnemonic, external_link_id, recoded_category AS product_line, season,
    coalesce(sum(price), 0) AS price,
    count(price) AS tickets_bought,
    count(price) FILTER (updated_event_category <> recoded_category) AS recoded_tickets,
    min(transaction_datetime) AS date_purchased
FROM subscriber_purchases
JOIN performance_categories USING (org_mnemonic, event_id)
WHERE recoded_category IN ('Broadway', 'Concert') AND season IS NOT NULL
GROUP BY ALL
