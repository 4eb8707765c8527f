-- The columns of the season rollup that the stream reports.
SELECT * EXCLUDE (average_ticket_price) FROM customer_season_rollup
