-- How often each category level occurs in each feature set.
WITH counts AS (
    SELECT
        org_mnemonic, feature, coalesce(known, 'Unknown') AS feature_level,
        count(*) FILTER (feature_set = 'train') AS train_rows,
        count(*) FILTER (feature_set = 'score') AS score_rows
    FROM (
        SELECT
            org_mnemonic, feature_set,
            unnest(['gender', 'marital_status', 'education_level', 'income_level']) AS feature,
            unnest([gender, marital_status, education_level, income_level]) AS known
        FROM feature_set_keys
        LEFT JOIN profile_features USING (org_mnemonic, external_link_id)
    )
    GROUP BY ALL
)
SELECT
    *,
    train_rows / nullif(sum(train_rows) OVER (PARTITION BY org_mnemonic, feature), 0) AS train_share,
    score_rows / nullif(sum(score_rows) OVER (PARTITION BY org_mnemonic, feature), 0) AS score_share,
    train_rows = 0 AS unseen_in_training
FROM counts
