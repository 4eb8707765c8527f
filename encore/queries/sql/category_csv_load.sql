-- The category sheet after a trip through CSV, which cannot tell an empty cell from a missing one.
SELECT event_id, nullif(updated_event_category, '') AS updated_event_category, id_was_missing
FROM category_sheet
