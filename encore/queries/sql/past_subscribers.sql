-- Bought seasons whose outcome is final.
SELECT * FROM season_grid WHERE did_buy_this_season = 1 AND season <= last_season - 2
