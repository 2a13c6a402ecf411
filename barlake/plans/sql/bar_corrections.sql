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
s AS (
  SELECT ticker, exchange, "timestamp", count(*) AS n_stored, min(close) AS stored_close_min,
         max(close) AS stored_close_max
  FROM stored_bars GROUP BY ticker, exchange, "timestamp"
),
d AS (
  SELECT ticker, exchange, "timestamp", count(*) AS n_delivered,
         first(close ORDER BY request_id DESC, pos DESC) AS new_close
  FROM accepted GROUP BY ticker, exchange, "timestamp"
),
ch AS (
  SELECT x.ticker, x.exchange, x."timestamp", bool_or(x.close IS DISTINCT FROM d.new_close) AS changed
  FROM stored_bars x JOIN d USING (ticker, exchange, "timestamp")
  GROUP BY x.ticker, x.exchange, x."timestamp"
)
SELECT ticker, exchange, "timestamp", n_stored, n_delivered, stored_close_min, stored_close_max,
  new_close, changed
FROM s JOIN d USING (ticker, exchange, "timestamp") JOIN ch USING (ticker, exchange, "timestamp")
