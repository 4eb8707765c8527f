-- The last runs of the one tenant that published them, and the first runs of the others.
SELECT * EXCLUDE (is_first, is_last)
FROM logged_runs
WHERE CASE WHEN org_mnemonic = 'OPAL' THEN is_last ELSE is_first END
