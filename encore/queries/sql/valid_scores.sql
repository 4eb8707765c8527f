-- Logged scores that are probabilities, without repeats. Parquet statistics ignore NaN, so it is tested by name.
SELECT DISTINCT * FROM score_log WHERE probability BETWEEN 0 AND 1 AND NOT isnan(probability)
