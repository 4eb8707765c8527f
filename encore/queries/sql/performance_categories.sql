-- Each performance with its season and the categories that the sheet gives it.
SELECT
    org_mnemonic,
    event_id,
    start_datetime,
    CAST(year(start_datetime) AS INTEGER) AS season,
    updated_event_category,
    CASE
        WHEN updated_event_category IN ('Movies', 'Musicals', 'Stand Up Comedy') THEN 'Broadway'
        WHEN updated_event_category IN ('Special Guest', 'Chamber Music', 'Uncategorized') THEN 'Concert'
        WHEN updated_event_category = 'Visual Arts' THEN 'Other'
        ELSE updated_event_category
    END AS recoded_category
FROM performances
LEFT JOIN category_sheet USING (event_id)
