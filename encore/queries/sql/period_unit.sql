-- The name that date_trunc has for the frequency.
SELECT MAP {'D': 'day', 'W': 'week', 'M': 'month', 'Q': 'quarter', 'Y': 'year'}[freq] AS unit FROM settings
