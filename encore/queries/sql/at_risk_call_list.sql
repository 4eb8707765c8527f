-- Each tenant's 100 unrenewed subscribers with the most revenue at risk.
SELECT
    org_mnemonic,
    external_link_id,
    CAST(row_number() OVER (
        PARTITION BY org_mnemonic ORDER BY price * (1 - renewal_risk_score) DESC, external_link_id
    ) AS INTEGER) AS call_rank,
    price,
    renewal_risk_score,
    price * (1 - renewal_risk_score) AS revenue_at_risk,
    last_connected_at
FROM known_renewal_override
LEFT JOIN contact_totals USING (org_mnemonic, external_link_id)
WHERE bought_next_season = 0 AND renewal_risk_score IS NOT NULL
QUALIFY call_rank <= 100
