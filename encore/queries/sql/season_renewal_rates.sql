-- Subscribers, renewals and revenue per season.
SELECT
    org_mnemonic,
    season,
    count(*) AS subscribers,
    CAST(sum(bought_next_season) AS BIGINT) AS renewed,
    renewed / subscribers AS renewal_rate,
    sum(price) AS revenue
FROM season_grid
WHERE did_buy_this_season = 1
GROUP BY org_mnemonic, season
