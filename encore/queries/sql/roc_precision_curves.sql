-- One point of the ROC and precision-recall curves per distinct probability.
SELECT DISTINCT
    org_mnemonic,
    probability AS threshold,
    CAST(sum(target) OVER at_or_above AS BIGINT) AS tp,
    CAST(sum(1 - target) OVER at_or_above AS BIGINT) AS fp,
    tp / nullif(sum(target) OVER tenant, 0) AS recall,
    fp / nullif(sum(1 - target) OVER tenant, 0) AS false_positive_rate,
    tp / (tp + fp) AS "precision"
FROM score_outcomes
WINDOW tenant AS (PARTITION BY org_mnemonic), at_or_above AS (PARTITION BY org_mnemonic ORDER BY probability DESC)
