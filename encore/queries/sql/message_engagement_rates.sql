-- Season-to-date message counts and rates of each bought season.
SELECT
    org_mnemonic, external_link_id, season, season_freq_index_calculation,
    CAST(coalesce(sum(count_of_mobile_comms) OVER so_far, 0) AS BIGINT) AS messages,
    CAST(coalesce(sum(count_of_mobile_comms_viewed) OVER so_far, 0) AS BIGINT) AS viewed,
    CAST(coalesce(sum(count_of_mobile_comms_engaged) OVER so_far, 0) AS BIGINT) AS engaged,
    viewed / nullif(messages, 0) AS mobile_comms_view_rate,
    engaged / nullif(messages, 0) AS mobile_comms_engagement_rate
FROM customer_season_rollup
JOIN season_calendar USING (org_mnemonic, season)
LEFT JOIN period_messages USING (org_mnemonic, external_link_id, start_of_freq)
WINDOW so_far AS (PARTITION BY org_mnemonic, external_link_id, season ORDER BY start_of_freq)
