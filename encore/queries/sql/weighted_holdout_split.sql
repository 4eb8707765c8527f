-- Each training row's holdout role and class weights.
WITH roles AS (
    SELECT
        org_mnemonic, external_link_id, season, season_freq_index_calculation, bought_next_season AS target,
        CASE sign(season - (max(season) OVER (PARTITION BY org_mnemonic) - 2))
            WHEN -1 THEN 'fit' WHEN 0 THEN 'test' ELSE 'unused'
        END AS holdout_role
    FROM feature_set_keys
    WHERE feature_set = 'train'
)
SELECT
    *,
    count(*) OVER (PARTITION BY org_mnemonic) / (2 * count(*) OVER (PARTITION BY org_mnemonic, target)) AS weight_all,
    CASE WHEN holdout_role = 'fit' THEN
        count(*) OVER (PARTITION BY org_mnemonic, holdout_role)
        / (2 * count(*) OVER (PARTITION BY org_mnemonic, holdout_role, target))
    END AS weight_fit
FROM roles
