-- Current subscribers' latest logged scores, with 1 for those who have renewed.
SELECT
    org_mnemonic, external_link_id, season, bought_next_season, price,
    probability AS logged_probability,
    CASE WHEN bought_next_season = 1 THEN 1 ELSE probability END AS renewal_risk_score
FROM season_grid
LEFT JOIN season_scores USING (org_mnemonic, external_link_id, season)
WHERE did_buy_this_season = 1 AND season = last_season - 1
