-- Lapses in each tenth of a season's subscribers, from the lowest scores up.
WITH placed AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY org_mnemonic, season ORDER BY probability, external_link_id) - 1 AS place,
        count(*) OVER (PARTITION BY org_mnemonic, season) AS everyone,
        nullif(sum(1 - target) OVER (PARTITION BY org_mnemonic, season), 0) AS all_lapsed,
        CAST(1 + 10 * place // everyone AS INTEGER) AS decile
    FROM score_outcomes
)
SELECT
    org_mnemonic, season, decile,
    count(*) AS subscribers,
    count(*) FILTER (target = 0) AS lapsed,
    avg(1 - target) / (all_lapsed / everyone) AS lift,
    sum(sum(1 - target)) OVER (PARTITION BY org_mnemonic, season ORDER BY decile) / all_lapsed AS cumulative_capture
FROM placed
GROUP BY org_mnemonic, season, decile, everyone, all_lapsed
