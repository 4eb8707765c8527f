-- Every valid score once, with the one before it in the same season.
SELECT
    org_mnemonic, external_link_id, product_line, scoring_date, org_mnemonic AS client, season,
    probability AS renewal_risk_score,
    lag(probability) OVER (
        PARTITION BY org_mnemonic, external_link_id, product_line, season ORDER BY scoring_date
    ) AS previous_score
FROM valid_scores
