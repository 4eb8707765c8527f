-- Renewal in finished seasons by the quarters of their tickets that subscribers used.
WITH attendance AS (
    SELECT
        org_mnemonic, external_link_id, season,
        CAST(4 * count(DISTINCT used) // count(DISTINCT ticket_id) AS INTEGER) AS attendance_band
    FROM subscription_purchases
    LEFT JOIN (
        SELECT DISTINCT org_mnemonic, ticket_id, ticket_id AS used FROM subscription_scans
    ) USING (org_mnemonic, ticket_id)
    GROUP BY ALL
)
SELECT
    org_mnemonic, season, attendance_band,
    count(*) AS subscribers,
    count(*) FILTER (bought_next_season = 1) AS renewed,
    avg(bought_next_season) AS renewal_rate
FROM past_subscribers
JOIN attendance USING (org_mnemonic, external_link_id, season)
GROUP BY ALL
