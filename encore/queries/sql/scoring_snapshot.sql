-- The scoring rows of the period before the one that contains noon on 2025-10-15.
SELECT
    org_mnemonic, external_link_id, season, season_freq_index_calculation, start_of_freq,
    TIMESTAMP '2025-10-15 12:00:00' AS scoring_date,
    bought_next_season, numeric_inputs, gender, marital_status, education_level, income_level
FROM feature_sets
WHERE feature_set = 'score'
WINDOW periods AS (PARTITION BY org_mnemonic, external_link_id ORDER BY season_freq_index_calculation)
QUALIFY scoring_date BETWEEN lead(start_of_freq) OVER periods AND lead(end_of_freq) OVER periods
