-- Season spend as known at the end of each period.
SELECT
    org_mnemonic, external_link_id, season, season_freq_index_calculation,
    coalesce(sum(price) FILTER (transaction_datetime <= end_of_freq), 0) AS price_to_date,
    count(price) FILTER (transaction_datetime <= end_of_freq) AS tickets_to_date,
    count(*) FILTER (transaction_datetime > end_of_freq) > 0 AS sees_future
FROM subscription_purchases
JOIN season_calendar USING (org_mnemonic, season)
GROUP BY ALL
