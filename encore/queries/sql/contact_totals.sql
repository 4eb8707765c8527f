-- Each customer's lifetime contact counts and latest contacts.
SELECT *
FROM (
    SELECT
        org_mnemonic, external_link_id,
        CAST(sum(num_touchpoints) AS BIGINT) AS total_touchpoints,
        CAST(sum(num_connected_touchpoints) AS BIGINT) AS total_connected,
        CAST(sum(num_non_connected_touchpoints) AS BIGINT) AS total_non_connected
    FROM period_touchpoints
    GROUP BY ALL
)
JOIN (
    SELECT
        org_mnemonic, external_link_id,
        max(create_datetime) AS last_contact_at,
        max(create_datetime) FILTER (connected) AS last_connected_at
    FROM staff_contacts
    GROUP BY ALL
) USING (org_mnemonic, external_link_id)
