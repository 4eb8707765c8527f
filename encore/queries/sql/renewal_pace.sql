-- Renewals in and up to each period of a season.
WITH renewals AS (
    SELECT org_mnemonic, season, lead(date_purchased) OVER (
        PARTITION BY org_mnemonic, external_link_id ORDER BY season
    ) AS renewed_at
    FROM season_grid
    QUALIFY did_buy_this_season = 1 AND season < last_season
)
SELECT
    org_mnemonic, season, season_freq_index_calculation,
    count(*) AS subscribers,
    count(*) FILTER (renewed_at BETWEEN start_of_freq AND end_of_freq) AS renewed_this_week,
    count(*) FILTER (renewed_at <= end_of_freq) AS renewed_so_far,
    renewed_so_far / subscribers AS renewed_share
FROM renewals
JOIN season_calendar USING (org_mnemonic, season)
GROUP BY org_mnemonic, season, season_freq_index_calculation
