-- The valid scores of every tenant's last runs.
SELECT * EXCLUDE (is_first, is_last) FROM logged_runs WHERE is_last AND renewal_risk_score BETWEEN 0 AND 1
