-- Lifetime and season-to-date totals of each activity. Adding 0 * X hides a total where X is null.
SELECT
    org_mnemonic, external_link_id, season, season_freq_index_calculation,
    sum(payment_amount) OVER lifetime AS cumulative_payment_amount,
    sum(payment_amount) OVER this_season AS cumulative_season_payment_amount,
    sum(pledge_amount) OVER lifetime AS cumulative_pledge_amount,
    sum(pledge_amount) OVER this_season AS cumulative_season_pledge_amount,
    CAST(sum(count_of_mobile_comms) OVER lifetime AS BIGINT) + 0 * count_of_mobile_comms
        AS cumulative_count_of_mobile_comms,
    CAST(sum(count_of_mobile_comms) OVER this_season AS BIGINT) + 0 * count_of_mobile_comms
        AS cumulative_season_count_of_mobile_comms,
    CAST(sum(count_of_mobile_comms_viewed) OVER lifetime AS BIGINT) + 0 * count_of_mobile_comms_viewed
        AS cumulative_count_of_mobile_comms_viewed,
    CAST(sum(count_of_mobile_comms_viewed) OVER this_season AS BIGINT) + 0 * count_of_mobile_comms_viewed
        AS cumulative_season_count_of_mobile_comms_viewed,
    CAST(sum(count_of_mobile_comms_engaged) OVER lifetime AS BIGINT) + 0 * count_of_mobile_comms_engaged
        AS cumulative_count_of_mobile_comms_engaged,
    CAST(sum(count_of_mobile_comms_engaged) OVER this_season AS BIGINT) + 0 * count_of_mobile_comms_engaged
        AS cumulative_season_count_of_mobile_comms_engaged,
    CAST(sum(count_of_scans) OVER lifetime AS BIGINT) AS cumulative_count_of_scans,
    CAST(sum(count_of_scans) OVER this_season AS BIGINT) AS cumulative_season_count_of_scans,
    CAST(sum(num_touchpoints) OVER lifetime AS BIGINT) AS cumulative_num_touchpoints,
    CAST(sum(num_touchpoints) OVER this_season AS BIGINT) AS cumulative_season_num_touchpoints,
    CAST(sum(num_connected_touchpoints) OVER lifetime AS BIGINT) AS cumulative_num_connected_touchpoints,
    CAST(sum(num_connected_touchpoints) OVER this_season AS BIGINT) AS cumulative_season_num_connected_touchpoints,
    CAST(sum(num_non_connected_touchpoints) OVER lifetime AS BIGINT) AS cumulative_num_non_connected_touchpoints,
    CAST(sum(num_non_connected_touchpoints) OVER this_season AS BIGINT)
        AS cumulative_season_num_non_connected_touchpoints
FROM activity_panel
WINDOW
    lifetime AS (PARTITION BY org_mnemonic, external_link_id ORDER BY season, season_freq_index_calculation),
    this_season AS (PARTITION BY org_mnemonic, external_link_id, season ORDER BY season_freq_index_calculation)
