-- The period in which each season was bought, and every period's distance from the usual one.
WITH flagged AS (
    SELECT
        org_mnemonic, external_link_id, season, season_freq_index_calculation,
        if(date_purchased BETWEEN start_of_freq AND end_of_freq, 1, 0) AS bought_next_season_this_week,
        CASE
            WHEN season_freq_index_calculation = 0 AND date_purchased <= current_season_start THEN 1
            ELSE bought_next_season_this_week
        END AS freq_of_purchase
    FROM period_grid
), usual AS (
    SELECT org_mnemonic, external_link_id, season, avg(season_freq_index_calculation) OVER (
        PARTITION BY org_mnemonic, external_link_id ORDER BY season
    ) AS rolling_mean_freq_of_purchase
    FROM flagged
    WHERE freq_of_purchase = 1
)
SELECT *, abs(season_freq_index_calculation - rolling_mean_freq_of_purchase) AS freq_distance_from_average_purchase_freq
FROM flagged
LEFT JOIN usual USING (org_mnemonic, external_link_id, season)
