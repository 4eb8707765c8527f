-- Distinct messages sent, viewed and engaged with per customer and period, each counted by itself.
WITH dated AS (
    SELECT *, CAST(date_trunc((SELECT unit FROM period_unit), datetime) AS TIMESTAMP) AS start_of_freq
    FROM mobile_comms
    WHERE external_link_id IS NOT NULL AND datetime IS NOT NULL
)
SELECT *
FROM (
    SELECT org_mnemonic, external_link_id, start_of_freq, count(DISTINCT communication_id) AS count_of_mobile_comms
    FROM dated
    GROUP BY ALL
)
LEFT JOIN (
    SELECT
        org_mnemonic, external_link_id, start_of_freq, count(DISTINCT communication_id) AS count_of_mobile_comms_viewed
    FROM dated
    WHERE status IN ('VIEWED', 'RECEIVED')
    GROUP BY ALL
) USING (org_mnemonic, external_link_id, start_of_freq)
LEFT JOIN (
    SELECT
        org_mnemonic, external_link_id, start_of_freq, count(DISTINCT communication_id) AS count_of_mobile_comms_engaged
    FROM dated
    WHERE status IN ('READ', 'CLICKED', 'RESPONDED', 'PLAYED', 'LIKED')
    GROUP BY ALL
) USING (org_mnemonic, external_link_id, start_of_freq)
