-- Each performance's subscription tickets by who used them.
SELECT
    org_mnemonic, event_id, start_datetime,
    count(*) AS tickets,
    count(own) AS used_by_subscriber,
    count(scanned) - count(own) AS used_by_other,
    count(*) - count(scanned) AS unused
FROM (SELECT DISTINCT org_mnemonic, event_id, ticket_id FROM subscriptions WHERE ticket_id IS NOT NULL)
JOIN performances USING (org_mnemonic, event_id)
LEFT JOIN (SELECT DISTINCT org_mnemonic, ticket_id, 1 AS own FROM subscription_scans) USING (org_mnemonic, ticket_id)
LEFT JOIN (
    SELECT DISTINCT org_mnemonic, ticket_id, 1 AS scanned FROM ticket_history WHERE status = 'SCANNED'
) USING (org_mnemonic, ticket_id)
GROUP BY ALL
