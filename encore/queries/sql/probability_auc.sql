-- The AUC by the rank-sum formula, with tied rows sharing their mean rank, and the Brier score.
WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM score_outcomes
    WINDOW rising AS (PARTITION BY org_mnemonic, season ORDER BY probability)
)
SELECT
    org_mnemonic,
    season,
    count(*) FILTER (target = 1) AS positives,
    count(*) FILTER (target = 0) AS negatives,
    (sum(mean_rank * target) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc,
    avg(pow(probability - target, 2)) AS brier
FROM ranked
GROUP BY org_mnemonic, season
