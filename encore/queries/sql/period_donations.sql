-- Payments and pledges per customer and period.
SELECT
    org_mnemonic,
    external_link_id,
    CAST(date_trunc((SELECT unit FROM period_unit), received_date) AS TIMESTAMP) AS start_of_freq,
    coalesce(sum(if(isnan(payment_amount), NULL, payment_amount)), 0) AS payment_amount,
    coalesce(sum(if(isnan(pledge_amount), NULL, pledge_amount)), 0) AS pledge_amount
FROM donor
WHERE external_link_id IS NOT NULL AND received_date IS NOT NULL
GROUP BY 1, 2, 3
