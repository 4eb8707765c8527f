-- The dated performances of the product line, once per sheet row.
SELECT org_mnemonic, event_id, start_datetime, season
FROM performance_categories
WHERE updated_event_category = (SELECT product_line FROM settings) AND season IS NOT NULL
