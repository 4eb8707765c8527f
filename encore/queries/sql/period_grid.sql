-- The season grid, once per period of each season.
SELECT * FROM season_grid LEFT JOIN season_calendar USING (org_mnemonic, season)
