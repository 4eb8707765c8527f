-- Each year's new subscribers in every later season.
WITH cohorts AS (
    SELECT org_mnemonic, external_link_id, min(season) AS cohort_season FROM customer_season_rollup GROUP BY ALL
), followed AS (
    SELECT *, sum(1 - did_buy_this_season) OVER (PARTITION BY org_mnemonic, external_link_id ORDER BY season) AS pauses
    FROM season_grid
    JOIN cohorts USING (org_mnemonic, external_link_id)
    WHERE season >= cohort_season
)
SELECT
    org_mnemonic, cohort_season, season,
    count(*) AS cohort_size,
    count(price) AS subscribers,
    count(*) FILTER (pauses = 0) AS unbroken,
    count(price) / count(*) AS retention_rate
FROM followed
GROUP BY ALL
