-- Weekly activity rebuilt from everything, marking the weeks with a row loaded in 2025 or later.
SELECT
    org_mnemonic,
    external_link_id,
    CAST(date_trunc('week', moment) AS TIMESTAMP) AS start_of_freq,
    coalesce(sum(if(isnan(payment_amount), NULL, payment_amount)), 0) AS payment_amount,
    coalesce(sum(if(isnan(pledge_amount), NULL, pledge_amount)), 0) AS pledge_amount,
    CASE WHEN count(datetime) > 0 THEN count(DISTINCT communication_id) END AS count_of_mobile_comms,
    count(DISTINCT note_id) AS num_touchpoints,
    bool_or(loaded_at >= TIMESTAMP '2025-01-01') AS refreshed
FROM (
    SELECT *, received_date AS moment FROM donor
    UNION ALL BY NAME SELECT *, datetime AS moment FROM mobile_comms
    UNION ALL BY NAME SELECT *, create_datetime AS moment FROM touchpoints
)
WHERE external_link_id IS NOT NULL AND moment IS NOT NULL
GROUP BY ALL
