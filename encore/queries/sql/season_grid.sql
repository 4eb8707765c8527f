-- Every buyer in every sold season of the tenant, with the rollup's values and the renewal label.
SELECT
    *,
    CAST(price IS NOT NULL AS INTEGER) AS did_buy_this_season,
    lead(CAST(price IS NOT NULL AS INTEGER)) OVER (
        PARTITION BY org_mnemonic, external_link_id ORDER BY season
    ) AS bought_next_season,
    max(season) OVER (PARTITION BY org_mnemonic) AS last_season
FROM (SELECT DISTINCT org_mnemonic, external_link_id FROM customer_season_rollup)
JOIN (SELECT DISTINCT org_mnemonic, season FROM customer_season_rollup) USING (org_mnemonic)
LEFT JOIN customer_season_rollup USING (org_mnemonic, external_link_id, season)
