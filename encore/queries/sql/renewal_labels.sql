-- Whether each subscriber bought each season and the next.
SELECT org_mnemonic, external_link_id, season, did_buy_this_season, bought_next_season FROM season_grid
