WITH t AS (
  SELECT * FROM trade_ticks WHERE price IS NOT NULL AND size IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tick_id ORDER BY recv_at) = 1
)
SELECT ticker, exchange, timezone('UTC', date_trunc('hour', ts AT TIME ZONE 'UTC')) AS "timestamp",
  first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
  first(price ORDER BY ts DESC, tick_id DESC) AS close, sum(size) AS volume,
  sum(price * size) AS volumeNotional, count(*) AS tradesDone
FROM t GROUP BY ticker, exchange, date_trunc('hour', ts AT TIME ZONE 'UTC')
