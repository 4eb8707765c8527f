-- Customer profiles as model inputs.
SELECT
    org_mnemonic,
    external_link_id,
    CAST(has_valid_first_name AS INTEGER) AS has_valid_first_name,
    CAST(has_valid_last_name AS INTEGER) AS has_valid_last_name,
    CAST(has_valid_phone AS INTEGER) AS has_valid_phone,
    CAST(has_valid_postal AS INTEGER) AS has_valid_postal,
    CAST(has_valid_email AS INTEGER) AS has_valid_email,
    CAST(birth_date IS NOT NULL AS INTEGER) AS has_dob,
    CAST(is_parent AS INTEGER) AS is_parent,
    household_size,
    if(isnan(distance_to_venue_miles), NULL, distance_to_venue_miles) AS distance_to_venue_miles,
    coalesce(gender, 'Unknown') AS gender,
    coalesce(marital_status, 'Unknown') AS marital_status,
    coalesce(education_level, 'Unknown') AS education_level,
    CASE
        WHEN coalesce(if(isnan(household_income), NULL, household_income), -1) < 0 THEN 'Unknown'
        WHEN household_income >= 200000 THEN '200k+'
        ELSE printf('%.0f-%.0fk', floor(household_income / 25000) * 25, floor(household_income / 25000) * 25 + 25)
    END AS income_level
FROM customer_profiles
