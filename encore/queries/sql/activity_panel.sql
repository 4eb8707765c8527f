-- The nine activities in every period of the panel.
SELECT
    org_mnemonic, external_link_id, season, season_freq_index_calculation, start_of_freq,
    coalesce(payment_amount, 0) AS payment_amount,
    coalesce(pledge_amount, 0) AS pledge_amount,
    count_of_mobile_comms,
    count_of_mobile_comms_viewed,
    count_of_mobile_comms_engaged,
    coalesce(count_of_scans, 0) AS count_of_scans,
    coalesce(num_touchpoints, 0) AS num_touchpoints,
    coalesce(num_connected_touchpoints, 0) AS num_connected_touchpoints,
    coalesce(num_non_connected_touchpoints, 0) AS num_non_connected_touchpoints
FROM period_grid
LEFT JOIN period_donations USING (org_mnemonic, external_link_id, start_of_freq)
LEFT JOIN period_messages USING (org_mnemonic, external_link_id, start_of_freq)
LEFT JOIN period_scans USING (org_mnemonic, external_link_id, start_of_freq)
LEFT JOIN period_touchpoints USING (org_mnemonic, external_link_id, start_of_freq)
