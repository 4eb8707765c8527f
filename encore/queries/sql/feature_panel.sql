-- The whole panel with all model inputs. A season without periods has the one slot -1.
SELECT
    org_mnemonic, external_link_id, season, grid.season_freq_index_calculation, season_freq_index_prediction_freq,
    grid.start_of_freq, end_of_freq, current_season_start, current_season_end, date_purchased, did_buy_this_season,
    bought_next_season_this_week, freq_of_purchase, bought_next_season,
    CAST([
        average_ticket_price, count_of_mobile_comms, count_of_mobile_comms_engaged, count_of_mobile_comms_viewed,
        count_of_scans, cumulative_count_of_mobile_comms, cumulative_count_of_mobile_comms_engaged,
        cumulative_count_of_mobile_comms_viewed, cumulative_count_of_scans, cumulative_num_connected_touchpoints,
        cumulative_num_non_connected_touchpoints, cumulative_num_touchpoints, cumulative_payment_amount,
        cumulative_pledge_amount, cumulative_season_count_of_mobile_comms,
        cumulative_season_count_of_mobile_comms_engaged, cumulative_season_count_of_mobile_comms_viewed,
        cumulative_season_count_of_scans, cumulative_season_num_connected_touchpoints,
        cumulative_season_num_non_connected_touchpoints, cumulative_season_num_touchpoints,
        cumulative_season_payment_amount, cumulative_season_pledge_amount, distance_to_venue_miles,
        freq_distance_from_average_purchase_freq, has_dob, has_valid_email, has_valid_first_name, has_valid_last_name,
        has_valid_phone, has_valid_postal, household_size, is_parent, last_years_price, last_years_purchase_days,
        num_connected_touchpoints, num_non_connected_touchpoints, num_touchpoints, payment_amount, pledge_amount,
        price, price_yearly_delta, purchase_days, purchase_days_yearly_delta, rolling_mean_freq_of_purchase,
        rolling_price_mean, rolling_price_sum, rolling_price_variance, rolling_purchase_days_mean,
        rolling_purchase_days_variance, rolling_seasons_bought, tickets_bought, tickets_bought_last_year,
        tickets_bought_yearly_delta
    ] AS DOUBLE[]) AS numeric_inputs,
    coalesce(gender, 'Unknown') AS gender,
    coalesce(marital_status, 'Unknown') AS marital_status,
    coalesce(education_level, 'Unknown') AS education_level,
    coalesce(income_level, 'Unknown') AS income_level
FROM (SELECT *, coalesce(season_freq_index_calculation, -1) AS slot FROM period_grid) AS grid
JOIN purchase_history_features USING (org_mnemonic, external_link_id, season)
JOIN year_over_year_features USING (org_mnemonic, external_link_id, season)
JOIN (SELECT *, coalesce(season_freq_index_calculation, -1) AS slot FROM activity_panel)
    USING (org_mnemonic, external_link_id, season, slot)
JOIN (SELECT *, coalesce(season_freq_index_calculation, -1) AS slot FROM cumulative_activity)
    USING (org_mnemonic, external_link_id, season, slot)
JOIN (SELECT *, coalesce(season_freq_index_calculation, -1) AS slot FROM purchase_timing)
    USING (org_mnemonic, external_link_id, season, slot)
LEFT JOIN profile_features USING (org_mnemonic, external_link_id)
