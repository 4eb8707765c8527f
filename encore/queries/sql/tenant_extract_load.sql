-- The size and time range of each extract, per tenant.
SELECT extract_name, org_mnemonic, count(*) AS row_count, min(moment) AS first_time, max(moment) AS last_time
FROM (
    SELECT 'performances' AS extract_name, org_mnemonic, start_datetime AS moment FROM performances
    UNION ALL SELECT 'ticket_purchaser', org_mnemonic, transaction_datetime FROM ticket_purchaser
    UNION ALL SELECT 'mobile_comms', org_mnemonic, datetime FROM mobile_comms
    UNION ALL SELECT 'donor', org_mnemonic, received_date FROM donor
    UNION ALL SELECT 'touchpoints', org_mnemonic, create_datetime FROM touchpoints
    UNION ALL SELECT 'customer_profiles', org_mnemonic, NULL FROM customer_profiles
    UNION ALL SELECT 'subscriptions', org_mnemonic, transaction_datetime FROM subscriptions
    UNION ALL SELECT 'admissions', org_mnemonic, transaction_datetime FROM ticket_history WHERE status = 'SCANNED'
)
GROUP BY ALL
