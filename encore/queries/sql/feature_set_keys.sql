-- The panel rows that are trained on and those that are scored.
SELECT 'train' AS feature_set, org_mnemonic, external_link_id, season, season_freq_index_calculation, bought_next_season
FROM period_grid
WHERE did_buy_this_season = 1 AND bought_next_season IS NOT NULL AND date_purchased < start_of_freq
    AND (season <= last_season - 2 OR (season = last_season - 1 AND bought_next_season = 1))
UNION ALL
SELECT 'score', org_mnemonic, external_link_id, season, season_freq_index_calculation, bought_next_season
FROM period_grid
WHERE did_buy_this_season = 1 AND season = last_season - 1
