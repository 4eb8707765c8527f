-- The category sheet with its numeric ids as text.
SELECT
    CAST(TRY_CAST(trunc(coalesce(if(isnan(new_event_id), NULL, new_event_id), 0)) AS BIGINT) AS VARCHAR) AS event_id,
    updated_event_category,
    if(isnan(new_event_id), NULL, new_event_id) IS NULL AS id_was_missing
FROM event_categories
