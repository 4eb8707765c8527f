-- The published Broadway scores, with 1 for those who have bought season 2026.
WITH renewals AS (
    SELECT org_mnemonic, external_link_id, season, date_purchased FROM customer_season_rollup WHERE season = 2026
)
SELECT
    org_mnemonic,
    external_link_id,
    CASE WHEN season IS NOT NULL THEN 1 ELSE attr_value END AS attr_value,
    season IS NOT NULL AS has_renewed,
    date_purchased AS renewed_at
FROM profile_attributes
LEFT JOIN renewals USING (org_mnemonic, external_link_id)
WHERE attr_name = 'broadway_renewal_risk_score'
