-- Accounts with at least 1% of their tenant's ticket history.
SELECT
    org_mnemonic,
    customer_id,
    CAST(sum(count(*)) OVER (PARTITION BY org_mnemonic) AS BIGINT) AS tenant_rows,
    count(*) AS estimated_rows
FROM ticket_history
WHERE customer_id IS NOT NULL
GROUP BY org_mnemonic, customer_id
QUALIFY estimated_rows * 100 >= tenant_rows
