-- Distinct staff notes per customer and period.
SELECT
    org_mnemonic,
    external_link_id,
    CAST(date_trunc((SELECT unit FROM period_unit), create_datetime) AS TIMESTAMP) AS start_of_freq,
    count(DISTINCT note_id) AS num_touchpoints,
    count(DISTINCT note_id) FILTER (connected) AS num_connected_touchpoints,
    count(DISTINCT note_id) FILTER (NOT connected) AS num_non_connected_touchpoints
FROM staff_contacts
GROUP BY 1, 2, 3
