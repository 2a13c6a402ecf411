SELECT s.ticker, s.exchange, s.year, s.month, s."timestamp", s.open, s.high, s.low, s.close, s.volume, s.volumeNotional, s.tradesDone
FROM stored_bars s SEMI JOIN month_progress p USING (ticker, exchange, year, month)
