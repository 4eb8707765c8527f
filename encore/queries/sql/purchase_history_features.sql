-- Count, spend, means and variances of each customer's seasons so far.
SELECT
    org_mnemonic, external_link_id, season,
    count(price) OVER so_far AS rolling_seasons_bought,
    CASE WHEN price IS NOT NULL THEN sum(price) OVER so_far END AS rolling_price_sum,
    avg(price) OVER so_far AS rolling_price_mean,
    var_samp(price) OVER so_far AS rolling_price_variance,
    avg(purchase_days) OVER so_far AS rolling_purchase_days_mean,
    var_samp(purchase_days) OVER so_far AS rolling_purchase_days_variance
FROM season_grid
WINDOW so_far AS (PARTITION BY org_mnemonic, external_link_id ORDER BY season)
