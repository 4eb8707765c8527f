-- Dated facts by how many weeks after their own they were loaded.
WITH delays AS (
    SELECT table_name, org_mnemonic, CAST(
        greatest(date_diff('day', date_trunc('week', moment), date_trunc('week', loaded_at)) // 7, 0) AS INTEGER
    ) AS periods_late, count(*) AS row_count
    FROM (
        SELECT 'donor' AS table_name, org_mnemonic, received_date AS moment, loaded_at FROM donor
        UNION ALL SELECT 'mobile_comms', org_mnemonic, datetime, loaded_at FROM mobile_comms
        UNION ALL SELECT 'touchpoints', org_mnemonic, create_datetime, loaded_at FROM touchpoints
        UNION ALL SELECT 'ticket_purchaser', org_mnemonic, transaction_datetime, loaded_at FROM ticket_purchaser
        UNION ALL SELECT 'ticket_history', org_mnemonic, transaction_datetime, loaded_at FROM ticket_history
    )
    WHERE moment IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    sum(row_count) OVER (PARTITION BY table_name, org_mnemonic ORDER BY periods_late)
        / sum(row_count) OVER (PARTITION BY table_name, org_mnemonic) AS share_arrived
FROM delays
