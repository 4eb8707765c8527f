-- The profile attributes after each customer's latest valid score has been published.
WITH winners AS (
    SELECT *, lower(product_line) || '_renewal_risk_score' AS attr_name
    FROM valid_scores
    QUALIFY row_number() OVER (
        PARTITION BY org_mnemonic, external_link_id, lower(product_line) ORDER BY scoring_date DESC, probability DESC
    ) = 1
)
SELECT
    org_mnemonic, external_link_id, attr_name,
    coalesce(probability, attr_value) AS attr_value,
    coalesce(scoring_date, stored.updated_at) AS updated_at,
    CASE
        WHEN scoring_date IS NULL THEN 'kept'
        WHEN stored.updated_at IS NULL THEN 'inserted'
        ELSE 'updated'
    END AS action
FROM profile_attributes AS stored
FULL JOIN winners USING (org_mnemonic, external_link_id, attr_name)
