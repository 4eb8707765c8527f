-- Each run's size, failures and mean score, and its population stability index against the run before.
WITH runs AS (
    SELECT
        org_mnemonic, product_line, scoring_date,
        count(probability) AS scored,
        count(*) - count(probability) AS failed,
        avg(probability) AS mean_score
    FROM logged_runs
    LEFT JOIN valid_scores USING (org_mnemonic, external_link_id, product_line, scoring_date)
    GROUP BY ALL
), filled_bins AS (
    SELECT org_mnemonic, product_line, scoring_date, least(floor(probability * 10), 9) AS bin, count(*) AS members
    FROM valid_scores
    GROUP BY ALL
), shares AS (
    SELECT *, (coalesce(members, 0) + 0.5e0) / (scored + 5) AS portion
    FROM (SELECT *, unnest(range(10)) AS bin FROM runs)
    LEFT JOIN filled_bins USING (org_mnemonic, product_line, scoring_date, bin)
)
SELECT
    org_mnemonic, product_line, scoring_date, scored, failed, mean_score,
    sum((portion - earlier) * ln(portion / earlier)) AS stability_index
FROM (
    SELECT *, lag(portion) OVER (PARTITION BY org_mnemonic, product_line, bin ORDER BY scoring_date) AS earlier
    FROM shares
)
GROUP BY ALL
