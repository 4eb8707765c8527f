-- The confusion matrix and its metrics per tenant and season.
SELECT
    org_mnemonic,
    season,
    count(*) FILTER (probability > 0.5 AND target = 1) AS tp,
    count(*) FILTER (probability > 0.5 AND target = 0) AS fp,
    count(*) FILTER (probability <= 0.5 AND target = 1) AS fn,
    count(*) FILTER (probability <= 0.5 AND target = 0) AS tn,
    tp / greatest(tp + fn, 1) AS recall,
    tp / greatest(tp + fp, 1) AS "precision",
    (tp + tn) / count(*) AS accuracy,
    CASE WHEN min(target) < max(target) THEN (recall + tn / (tn + fp)) / 2 END AS auc
FROM score_outcomes
GROUP BY org_mnemonic, season
