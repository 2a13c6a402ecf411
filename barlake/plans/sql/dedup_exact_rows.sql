SELECT DISTINCT ticker, exchange, year, month, "timestamp", open, high, low, close,
  volume, volumeNotional, tradesDone
FROM stored_bars
