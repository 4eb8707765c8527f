-- The training and scoring sets with all model inputs.
SELECT feature_set, panel.*
FROM feature_set_keys AS chosen
JOIN feature_panel AS panel
    ON panel.org_mnemonic = chosen.org_mnemonic
    AND panel.external_link_id = chosen.external_link_id
    AND panel.season = chosen.season
    AND panel.season_freq_index_calculation IS NOT DISTINCT FROM chosen.season_freq_index_calculation
