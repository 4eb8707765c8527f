-- Each customer's season compared with the one before.
SELECT
    org_mnemonic, external_link_id, season,
    lag(price) OVER seasons AS last_years_price,
    lag(tickets_bought) OVER seasons AS tickets_bought_last_year,
    lag(purchase_days) OVER seasons AS last_years_purchase_days,
    price - last_years_price AS price_yearly_delta,
    tickets_bought - tickets_bought_last_year AS tickets_bought_yearly_delta,
    CASE WHEN purchase_days IS NOT NULL THEN 0e0 END AS purchase_days_yearly_delta,
    purchase_days - last_years_purchase_days AS purchase_days_true_delta
FROM season_grid
WINDOW seasons AS (PARTITION BY org_mnemonic, external_link_id ORDER BY season)
