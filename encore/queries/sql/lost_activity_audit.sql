-- Gifts, messages and contacts by the first reason that keeps them out of the panel.
WITH facts AS (
    SELECT 'donor' AS table_name, org_mnemonic, external_link_id, received_date AS moment FROM donor
    UNION ALL SELECT 'mobile_comms', org_mnemonic, external_link_id, datetime FROM mobile_comms
    UNION ALL SELECT 'touchpoints', org_mnemonic, external_link_id, create_datetime FROM touchpoints
), buyers AS (
    SELECT DISTINCT org_mnemonic, external_link_id, 1 AS subscribed FROM subscription_purchases
), extents AS (
    SELECT org_mnemonic, min(start_of_freq) AS earliest, max(end_of_freq) AS latest FROM season_calendar GROUP BY ALL
), periods AS (
    SELECT org_mnemonic AS tenant, start_of_freq, end_of_freq FROM season_calendar
)
SELECT
    table_name,
    org_mnemonic,
    CASE
        WHEN external_link_id IS NULL OR moment IS NULL THEN 'no_key'
        WHEN subscribed IS NULL THEN 'not_a_subscriber'
        WHEN earliest IS NULL OR moment NOT BETWEEN earliest AND latest THEN 'outside_calendar'
        WHEN start_of_freq IS NULL THEN 'between_seasons'
        ELSE 'counted'
    END AS verdict,
    count(*) AS row_count,
    count(DISTINCT external_link_id) AS customers
FROM facts
LEFT JOIN buyers USING (org_mnemonic, external_link_id)
LEFT JOIN extents USING (org_mnemonic)
LEFT JOIN periods ON tenant = org_mnemonic AND moment BETWEEN start_of_freq AND end_of_freq
GROUP BY ALL
