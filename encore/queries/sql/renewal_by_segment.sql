-- Renewal in finished seasons by each level of each profile category.
SELECT
    org_mnemonic, season, feature, coalesce(known, 'Unknown') AS feature_level,
    count(*) AS subscribers,
    count(*) FILTER (bought_next_season = 1) AS renewed,
    avg(bought_next_season) AS renewal_rate
FROM (
    SELECT
        org_mnemonic, season, bought_next_season,
        unnest(['gender', 'marital_status', 'education_level', 'income_level']) AS feature,
        unnest([gender, marital_status, education_level, income_level]) AS known
    FROM past_subscribers
    LEFT JOIN profile_features USING (org_mnemonic, external_link_id)
)
GROUP BY ALL
