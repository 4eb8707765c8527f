-- The whole periods of every season.
SELECT
    org_mnemonic, season, season_freq_index_calculation,
    season_freq_index_calculation + 1 AS season_freq_index_prediction_freq,
    start_of_freq, end_of_freq, current_season_start, current_season_end
FROM season_calendar_frequencies
JOIN season_bounds USING (org_mnemonic, season)
WHERE freq = (SELECT freq FROM settings)
