-- Each customer's latest valid score per season of the product line.
SELECT org_mnemonic, external_link_id, season, scoring_date, probability
FROM valid_scores
WHERE product_line = (SELECT product_line FROM settings)
QUALIFY scoring_date = max(scoring_date) OVER (PARTITION BY org_mnemonic, external_link_id, season)
