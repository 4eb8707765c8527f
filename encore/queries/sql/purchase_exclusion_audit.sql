-- Purchases and their money by the first reason that keeps them out of the features.
WITH shows AS (
    SELECT
        org_mnemonic, event_id, start_datetime,
        count(updated_event_category) AS categories,
        count(*) FILTER (updated_event_category = (SELECT product_line FROM settings)) AS listings
    FROM performance_categories
    GROUP BY org_mnemonic, event_id, start_datetime
)
SELECT
    org_mnemonic,
    CASE
        WHEN subscribed IS NULL THEN 'not_subscription'
        WHEN categories IS NULL THEN 'unknown_performance'
        WHEN categories = 0 THEN 'no_category'
        WHEN listings = 0 THEN 'other_category'
        WHEN start_datetime IS NULL THEN 'undated_performance'
        WHEN external_link_id IS NULL THEN 'no_customer'
        WHEN listings > 1 THEN 'multiplied'
        ELSE 'kept'
    END AS verdict,
    count(*) AS row_count,
    coalesce(sum(if(isnan(price), NULL, price)), 0) AS price_total
FROM ticket_purchaser
LEFT JOIN (SELECT DISTINCT org_mnemonic, ticket_id, 1 AS subscribed FROM subscriptions) USING (org_mnemonic, ticket_id)
LEFT JOIN shows USING (org_mnemonic, event_id)
GROUP BY ALL
