-- The number and the largest of payments, and the mean pledge, in every period of the panel.
SELECT
    grid.org_mnemonic, grid.external_link_id, season, season_freq_index_calculation, start_of_freq,
    count(if(isnan(payment_amount), NULL, payment_amount)) AS payments,
    max(if(isnan(payment_amount), NULL, payment_amount)) AS largest_payment,
    avg(if(isnan(pledge_amount), NULL, pledge_amount)) AS mean_pledge
FROM period_grid AS grid
LEFT JOIN donor
    ON donor.org_mnemonic = grid.org_mnemonic
    AND donor.external_link_id = grid.external_link_id
    AND received_date BETWEEN start_of_freq AND end_of_freq
GROUP BY ALL
