-- The confusion matrix at each threshold on the chance of dropping out.
WITH cases AS (
    SELECT *, probability <= (100 - threshold_percent) / 100 AS drops_out
    FROM (SELECT *, CAST(unnest(range(5, 100, 5)) AS INTEGER) AS threshold_percent FROM score_outcomes)
)
SELECT
    org_mnemonic,
    threshold_percent,
    count(*) FILTER (NOT drops_out AND target = 1) AS tp,
    count(*) FILTER (drops_out AND target = 1) AS fn,
    count(*) FILTER (NOT drops_out AND target = 0) AS fp,
    count(*) FILTER (drops_out AND target = 0) AS tn,
    tp / greatest(tp + fp, 1) AS "precision",
    (tp + tn) / count(*) AS accuracy
FROM cases
GROUP BY org_mnemonic, threshold_percent
