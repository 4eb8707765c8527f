-- Each season's first and last subscribed performance, and the start of the next.
WITH observed AS (
    SELECT
        org_mnemonic,
        season,
        min(start_datetime) AS current_season_start,
        max(start_datetime) AS current_season_end,
        lead(min(start_datetime)) OVER (PARTITION BY org_mnemonic ORDER BY season) AS next_start
    FROM product_performances
    SEMI JOIN subscriptions USING (org_mnemonic, event_id)
    GROUP BY org_mnemonic, season
), spaced AS (
    SELECT *, coalesce(
        avg(floor((epoch_us(next_start) - epoch_us(current_season_start)) / 86400e6)) OVER (PARTITION BY org_mnemonic),
        365
    ) AS mean_gap_days
    FROM observed
)
SELECT
    org_mnemonic, season, current_season_start, current_season_end,
    coalesce(
        next_start, current_season_start + to_microseconds(CAST(mean_gap_days * 86400e6 AS BIGINT))
    ) AS next_season_start,
    mean_gap_days,
    next_start IS NULL AS is_estimated
FROM spaced
