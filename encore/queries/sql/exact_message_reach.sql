-- The true numbers of customers that the sketches of message reach estimate.
SELECT
    org_mnemonic,
    grain,
    CAST(
        CASE grain WHEN 'week' THEN date_trunc('week', datetime) WHEN 'year' THEN date_trunc('year', datetime) END
        AS TIMESTAMP
    ) AS period_start,
    count(*) AS row_count,
    count(DISTINCT external_link_id) AS customers_reached,
    count(DISTINCT external_link_id) FILTER (
        status IN ('READ', 'CLICKED', 'RESPONDED', 'PLAYED', 'LIKED')
    ) AS customers_engaged
FROM (SELECT *, unnest(['week', 'year', 'all']) AS grain FROM mobile_comms)
WHERE external_link_id IS NOT NULL AND datetime IS NOT NULL
GROUP BY ALL
