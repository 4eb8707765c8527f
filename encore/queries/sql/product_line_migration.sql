-- Customers by the product lines they held in one season and in the next.
WITH states AS (
    SELECT
        org_mnemonic, external_link_id, season,
        CASE WHEN count(DISTINCT updated_event_category) = 2 THEN 'Both' ELSE min(updated_event_category) END AS held
    FROM subscriber_purchases
    JOIN performance_categories USING (org_mnemonic, event_id)
    WHERE updated_event_category IN ('Broadway', 'Concert') AND season IS NOT NULL
    GROUP BY ALL
), moves AS (
    SELECT
        org_mnemonic, season,
        coalesce(held, 'None') AS from_state,
        lead(coalesce(held, 'None')) OVER (PARTITION BY org_mnemonic, external_link_id ORDER BY season) AS to_state
    FROM (SELECT DISTINCT org_mnemonic, external_link_id FROM states)
    JOIN (SELECT DISTINCT org_mnemonic, season FROM states) USING (org_mnemonic)
    LEFT JOIN states USING (org_mnemonic, external_link_id, season)
)
SELECT org_mnemonic, season, from_state, to_state, count(*) AS customers
FROM moves
WHERE to_state IS NOT NULL AND NOT (from_state = 'None' AND to_state = 'None')
GROUP BY ALL
