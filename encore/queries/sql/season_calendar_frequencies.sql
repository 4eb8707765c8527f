-- The whole periods of every season and frequency, found by trying each day as a period's first.
WITH days AS (
    SELECT *, unnest(generate_series(
        CAST(CAST(current_season_start AS DATE) AS TIMESTAMP), next_season_start, INTERVAL 1 DAY
    )) AS start_of_freq
    FROM season_bounds
), candidates AS (
    SELECT *, unnest(['D', 'W', 'W-MON', 'W-TUE', 'W-WED', 'W-THU', 'W-FRI', 'W-SAT', 'W-SUN', 'M', 'Q', 'Y']) AS freq
    FROM days
), periods AS (
    SELECT *, start_of_freq + CASE
        WHEN freq = 'D' THEN INTERVAL 1 DAY
        WHEN freq = 'W' AND dayname(start_of_freq) = 'Monday' THEN INTERVAL 7 DAY
        WHEN freq = 'W-' || upper(strftime(start_of_freq - INTERVAL 1 DAY, '%a')) THEN INTERVAL 7 DAY
        WHEN freq = 'M' AND start_of_freq = date_trunc('month', start_of_freq) THEN INTERVAL 1 MONTH
        WHEN freq = 'Q' AND start_of_freq = date_trunc('quarter', start_of_freq) THEN INTERVAL 3 MONTH
        WHEN freq = 'Y' AND start_of_freq = date_trunc('year', start_of_freq) THEN INTERVAL 1 YEAR
    END AS following_start
    FROM candidates
)
SELECT
    org_mnemonic,
    freq,
    season,
    CAST(
        row_number() OVER (PARTITION BY org_mnemonic, freq, season ORDER BY start_of_freq) - 1 AS INTEGER
    ) AS season_freq_index_calculation,
    start_of_freq,
    following_start - INTERVAL 1 MICROSECOND AS end_of_freq
FROM periods
WHERE start_of_freq >= current_season_start AND following_start <= next_season_start
