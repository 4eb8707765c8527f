-- A profile of every numeric input in each feature set.
SELECT
    org_mnemonic, feature_set, feature,
    count(*) AS n_rows,
    count(*) - count(amount) AS n_missing,
    avg(amount) AS mean_value,
    stddev_samp(amount) AS stddev_value,
    min(amount) AS min_value,
    max(amount) AS max_value,
    avg(amount) FILTER (bought_next_season = 1) AS mean_if_renewed,
    avg(amount) FILTER (bought_next_season = 0) AS mean_if_not
FROM feature_values
GROUP BY ALL
