-- Mean probability and observed renewal in ten bins.
SELECT
    org_mnemonic,
    CAST(least(floor(probability * 10), 9) AS INTEGER) AS score_bin,
    count(*) AS subscribers,
    count(*) FILTER (target = 1) AS renewed,
    avg(probability) AS mean_probability,
    avg(target) AS renewal_rate
FROM score_outcomes
GROUP BY ALL
