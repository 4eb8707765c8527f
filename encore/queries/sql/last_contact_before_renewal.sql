-- Each dated renewal with the latest staff note before it.
WITH renewals AS (
    SELECT org_mnemonic, external_link_id, season, date_purchased
    FROM season_grid
    QUALIFY date_purchased IS NOT NULL
        AND lag(did_buy_this_season) OVER (PARTITION BY org_mnemonic, external_link_id ORDER BY season) = 1
)
SELECT
    renewals.*, note_id, touchpoint_type, create_datetime,
    CAST(floor((epoch_us(date_purchased) - epoch_us(create_datetime)) / 86400e6) AS INTEGER) AS days_before
FROM renewals
LEFT JOIN touchpoints
    ON touchpoints.org_mnemonic = renewals.org_mnemonic
    AND touchpoints.external_link_id = renewals.external_link_id
    AND create_datetime < date_purchased
QUALIFY row_number() OVER (
    PARTITION BY renewals.org_mnemonic, renewals.external_link_id, season
    ORDER BY create_datetime DESC, note_id DESC NULLS LAST, touchpoint_type DESC NULLS LAST
) = 1
