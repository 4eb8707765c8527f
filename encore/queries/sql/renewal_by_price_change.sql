-- Renewal in finished seasons by the change in the customer's average ticket price, in bands of ten points.
WITH changes AS (
    SELECT
        *,
        lag(average_ticket_price) OVER (PARTITION BY org_mnemonic, external_link_id ORDER BY season) AS previous,
        floor(10 * (average_ticket_price - previous) / previous) AS tenths
    FROM season_grid
)
SELECT
    org_mnemonic,
    CAST(10 * greatest(least(tenths, 5), -5) AS INTEGER) AS change_percent,
    count(*) AS subscribers,
    count(*) FILTER (bought_next_season = 1) AS renewed,
    avg(bought_next_season) AS renewal_rate
FROM changes
WHERE season <= last_season - 2 AND average_ticket_price > 0 AND previous > 0
GROUP BY ALL
