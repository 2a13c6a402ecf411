SELECT ticker, exchange, start_date, pos FROM watchlist
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY pos) = 1
