WITH t AS (
  SELECT * FROM trade_ticks WHERE price IS NOT NULL AND size IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tick_id ORDER BY recv_at) = 1
),
nb AS (
  SELECT ticker, exchange, date_trunc('minute', ts AT TIME ZONE 'UTC') AS m,
    first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
    first(price ORDER BY ts DESC, tick_id DESC) AS close, sum(size) AS volume,
    sum(price * size) AS volumeNotional, count(*) AS tradesDone
  FROM t GROUP BY ticker, exchange, date_trunc('minute', ts AT TIME ZONE 'UTC')
),
newbars AS (
  SELECT ticker, exchange, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month,
    timezone('UTC', m) AS "timestamp", open, high, low, close, volume, volumeNotional, tradesDone
  FROM nb
),
touched AS (SELECT DISTINCT ticker, exchange, year, month FROM newbars),
u AS (
  SELECT *, 1 AS fresh FROM newbars
  UNION ALL
  SELECT s.ticker, s.exchange, s.year, s.month, s."timestamp", s.open, s.high, s.low, s.close, s.volume, s.volumeNotional, s.tradesDone, 0
  FROM stored_bars s SEMI JOIN touched USING (ticker, exchange, year, month)
)
SELECT ticker, exchange, year, month, "timestamp", open, high, low, close, volume, volumeNotional, tradesDone FROM u
QUALIFY row_number() OVER (PARTITION BY ticker, exchange, year, month, "timestamp"
  ORDER BY fresh DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, volumeNotional DESC NULLS LAST, tradesDone DESC NULLS LAST) = 1
