-- Distinct subscription tickets used per customer and period.
SELECT
    org_mnemonic,
    external_link_id,
    CAST(date_trunc((SELECT unit FROM period_unit), transaction_datetime) AS TIMESTAMP) AS start_of_freq,
    count(DISTINCT ticket_id) AS count_of_scans
FROM subscription_scans
WHERE external_link_id IS NOT NULL AND transaction_datetime IS NOT NULL
GROUP BY 1, 2, 3
