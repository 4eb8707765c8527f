-- The latest scores of finished seasons, with whether the subscriber renewed.
SELECT org_mnemonic, external_link_id, season, scoring_date, probability, bought_next_season AS target
FROM past_subscribers
JOIN season_scores USING (org_mnemonic, external_link_id, season)
