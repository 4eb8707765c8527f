-- Expected renewals and revenue by years of subscription.
SELECT
    org_mnemonic,
    rolling_seasons_bought AS seasons_bought,
    count(*) AS subscribers,
    count(*) FILTER (bought_next_season = 1) AS renewed,
    count(*) - count(renewal_risk_score) AS unscored,
    sum(price) AS current_revenue,
    coalesce(sum(renewal_risk_score), 0) AS expected_renewals,
    coalesce(sum(renewal_risk_score * price), 0) AS expected_revenue
FROM known_renewal_override
JOIN purchase_history_features USING (org_mnemonic, external_link_id, season)
GROUP BY ALL
