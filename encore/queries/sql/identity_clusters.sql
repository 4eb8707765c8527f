-- Identities grouped by the full transitive closure of shared accounts.
WITH RECURSIVE reachable (external_link_id, other) AS (
    SELECT external_link_id, external_link_id FROM account_identities
    UNION
    SELECT reachable.external_link_id, far.external_link_id
    FROM reachable
    JOIN account_identities AS near ON near.external_link_id = reachable.other
    JOIN account_identities AS far ON far.customer_id = near.customer_id
)
SELECT
    reachable.external_link_id,
    min(other) AS cluster_id,
    count(DISTINCT other) AS cluster_identities,
    count(DISTINCT customer_id) AS cluster_accounts
FROM reachable
JOIN account_identities ON account_identities.external_link_id = other
GROUP BY ALL
