-- Both feature sets with each category as dummies of the tenant's training levels.
WITH levels AS (
    SELECT
        org_mnemonic,
        list_sort(list(DISTINCT gender)) AS genders,
        list_sort(list(DISTINCT marital_status)) AS statuses,
        list_sort(list(DISTINCT education_level)) AS educations,
        list_sort(list(DISTINCT income_level)) AS incomes
    FROM feature_sets
    WHERE feature_set = 'train'
    GROUP BY org_mnemonic
)
SELECT
    feature_set, org_mnemonic, external_link_id, season, season_freq_index_calculation,
    bought_next_season AS target,
    numeric_inputs,
    coalesce([CAST(known = gender AS INTEGER) FOR known IN genders[2:]], []) AS gender_dummies,
    coalesce([CAST(known = marital_status AS INTEGER) FOR known IN statuses[2:]], []) AS marital_status_dummies,
    coalesce([CAST(known = education_level AS INTEGER) FOR known IN educations[2:]], []) AS education_level_dummies,
    coalesce([CAST(known = income_level AS INTEGER) FOR known IN incomes[2:]], []) AS income_level_dummies
FROM feature_sets
LEFT JOIN levels USING (org_mnemonic)
