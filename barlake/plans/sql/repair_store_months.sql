SELECT ticker, exchange,
  CAST(year("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS year,
  CAST(month("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS month,
  "timestamp", open, high, low, close, volume, volumeNotional, tradesDone
FROM stored_bars
QUALIFY row_number() OVER (PARTITION BY ticker, exchange, "timestamp" ORDER BY open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, volumeNotional DESC NULLS LAST, tradesDone DESC NULLS LAST) = 1
