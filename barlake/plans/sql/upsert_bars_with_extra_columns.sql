WITH latest AS (
  SELECT * FROM landed_bodies
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY landed_at DESC, body DESC) = 1
),
classed AS (
  SELECT *,
    CASE
      WHEN NOT coalesce(json_valid(body), false) THEN 'api_error'
      WHEN json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'error') THEN 'api_error'
      WHEN json_type(body) <> 'ARRAY' THEN 'invalid_format'
      WHEN json_array_length(body) = 0 THEN 'invalid_format'
      WHEN json_type(body, '$[0]') <> 'OBJECT' THEN 'invalid_format'
      WHEN NOT list_contains(json_keys(body, '$[0]'), 'priceData') THEN 'no_price_data'
      WHEN json_type(body, '$[0].priceData') <> 'ARRAY' THEN 'no_price_data'
      WHEN json_array_length(body, '$[0].priceData') = 0 THEN 'no_price_data'
      ELSE 'ok'
    END AS class
  FROM latest
),
raw AS (
  SELECT request_id, ticker, exchange, landed_at,
         unnest(json_extract(body, '$[0].priceData[*]')) AS e,
         unnest(range(CAST(json_array_length(body, '$[0].priceData') AS BIGINT))) AS pos
  FROM classed
  WHERE class = 'ok' AND json_type(body, '$[0].priceData') = 'ARRAY'
),
bars AS (
  SELECT request_id, CAST(pos AS INTEGER) AS pos, ticker, exchange, landed_at,
    TRY_CAST(CASE WHEN coalesce(json_extract_string(e, '$.date'), '') <> ''
                  THEN json_extract_string(e, '$.date')
                  ELSE json_extract_string(e, '$.timestamp') END AS TIMESTAMPTZ) AS "timestamp",
    CASE WHEN json_type(e, '$.open') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(e, '$.open') AS DOUBLE) END AS open,
    CASE WHEN json_type(e, '$.high') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(e, '$.high') AS DOUBLE) END AS high,
    CASE WHEN json_type(e, '$.low') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(e, '$.low') AS DOUBLE) END AS low,
    CASE WHEN json_type(e, '$.close') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(e, '$.close') AS DOUBLE) END AS close,
    CASE WHEN json_type(e, '$.volume') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(e, '$.volume') AS DOUBLE) END AS volume,
    CASE WHEN json_type(e, '$.volumeNotional') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(e, '$.volumeNotional') AS DOUBLE) END AS volumeNotional,
    CASE WHEN json_type(e, '$.tradesDone') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              AND CAST(json_extract(e, '$.tradesDone') AS DOUBLE)
                  = floor(CAST(json_extract(e, '$.tradesDone') AS DOUBLE))
         THEN CAST(CAST(json_extract(e, '$.tradesDone') AS DOUBLE) AS BIGINT) END AS tradesDone
  FROM raw
),
good AS (
  SELECT request_id FROM bars GROUP BY request_id HAVING count_if("timestamp" IS NULL) = 0
),
accepted AS (
  SELECT b.*,
         CAST(year(b."timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS year,
         CAST(month(b."timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS month
  FROM bars b SEMI JOIN good USING (request_id)
),
counted AS (
  SELECT * FROM trade_ticks WHERE price IS NOT NULL AND size IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tick_id ORDER BY recv_at) = 1
),
minutes AS (
  SELECT ticker, exchange, date_trunc('minute', ts AT TIME ZONE 'UTC') AS m,
    first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
    first(price ORDER BY ts DESC, tick_id DESC) AS close, sum(size) AS volume,
    sum(price * size) AS volumeNotional, count(*) AS tradesDone,
    coalesce(sum(size) FILTER (side = 'buy'), 0) AS buyVolume, coalesce(sum(size) FILTER (side = 'sell'), 0) AS sellVolume
  FROM counted GROUP BY ticker, exchange, date_trunc('minute', ts AT TIME ZONE 'UTC')
),
u AS (
  SELECT ticker, exchange, year, month, "timestamp", open, high, low, close, volume, volumeNotional, tradesDone, NULL AS buyVolume, NULL AS sellVolume, 2 AS batch, request_id, landed_at, pos FROM accepted
  UNION ALL
  SELECT ticker, exchange, CAST(year(m) AS INTEGER), CAST(month(m) AS INTEGER), timezone('UTC', m), open, high, low, close,
    volume, volumeNotional, tradesDone, buyVolume, sellVolume, 1, NULL, NULL, NULL
  FROM minutes
),
touched AS (SELECT DISTINCT ticker, exchange, year, month FROM u),
held AS (
  SELECT * FROM u
  UNION ALL
  SELECT ticker, exchange, year, month, "timestamp", open, high, low, close, volume, volumeNotional, tradesDone, NULL, NULL, 0, NULL, NULL, NULL FROM stored_bars SEMI JOIN touched USING (ticker, exchange, year, month)
)
SELECT ticker, exchange, year, month, "timestamp", open, high, low, close, volume, volumeNotional, tradesDone, buyVolume, sellVolume FROM held
QUALIFY row_number() OVER (PARTITION BY ticker, exchange, year, month, "timestamp"
  ORDER BY batch DESC, request_id DESC NULLS LAST, landed_at DESC NULLS LAST, pos DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
    low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, volumeNotional DESC NULLS LAST, tradesDone DESC NULLS LAST) = 1
