-- New, renewed, returned and lapsed customers per season, with their spend.
WITH classified AS (
    SELECT
        org_mnemonic, season, price,
        lag(price) OVER seasons AS previous_price,
        CASE
            WHEN price IS NOT NULL AND count(price) OVER seasons = 1 THEN 'new'
            WHEN price IS NOT NULL AND previous_price IS NOT NULL THEN 'renewed'
            WHEN price IS NOT NULL THEN 'returned'
            WHEN previous_price IS NOT NULL THEN 'lapsed'
        END AS flow
    FROM season_grid
    WINDOW seasons AS (PARTITION BY org_mnemonic, external_link_id ORDER BY season)
)
SELECT
    org_mnemonic, season, flow,
    count(*) AS customers,
    coalesce(sum(price), 0) AS revenue,
    coalesce(sum(previous_price), 0) AS previous_revenue
FROM classified
WHERE flow IS NOT NULL
GROUP BY ALL
