-- One row per row of the feature sets and numeric input.
SELECT
    org_mnemonic, feature_set, bought_next_season,
    unnest([
        'average_ticket_price', 'count_of_mobile_comms', 'count_of_mobile_comms_engaged',
        'count_of_mobile_comms_viewed', 'count_of_scans', 'cumulative_count_of_mobile_comms',
        'cumulative_count_of_mobile_comms_engaged', 'cumulative_count_of_mobile_comms_viewed',
        'cumulative_count_of_scans', 'cumulative_num_connected_touchpoints',
        'cumulative_num_non_connected_touchpoints', 'cumulative_num_touchpoints', 'cumulative_payment_amount',
        'cumulative_pledge_amount', 'cumulative_season_count_of_mobile_comms',
        'cumulative_season_count_of_mobile_comms_engaged', 'cumulative_season_count_of_mobile_comms_viewed',
        'cumulative_season_count_of_scans', 'cumulative_season_num_connected_touchpoints',
        'cumulative_season_num_non_connected_touchpoints', 'cumulative_season_num_touchpoints',
        'cumulative_season_payment_amount', 'cumulative_season_pledge_amount', 'distance_to_venue_miles',
        'freq_distance_from_average_purchase_freq', 'has_dob', 'has_valid_email', 'has_valid_first_name',
        'has_valid_last_name', 'has_valid_phone', 'has_valid_postal', 'household_size', 'is_parent',
        'last_years_price', 'last_years_purchase_days', 'num_connected_touchpoints', 'num_non_connected_touchpoints',
        'num_touchpoints', 'payment_amount', 'pledge_amount', 'price', 'price_yearly_delta', 'purchase_days',
        'purchase_days_yearly_delta', 'rolling_mean_freq_of_purchase', 'rolling_price_mean', 'rolling_price_sum',
        'rolling_price_variance', 'rolling_purchase_days_mean', 'rolling_purchase_days_variance',
        'rolling_seasons_bought', 'tickets_bought', 'tickets_bought_last_year', 'tickets_bought_yearly_delta'
    ]) AS feature,
    unnest(numeric_inputs) AS amount
FROM feature_sets
