-- Logged scores without repeats, with whether they belong to their product line's first and last run.
SELECT DISTINCT
    org_mnemonic, external_link_id, product_line, season, scoring_date,
    if(isnan(probability), NULL, probability) AS renewal_risk_score,
    scoring_date = min(scoring_date) OVER (PARTITION BY org_mnemonic, product_line) AS is_first,
    scoring_date = max(scoring_date) OVER (PARTITION BY org_mnemonic, product_line) AS is_last
FROM score_log
