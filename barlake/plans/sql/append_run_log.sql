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
landed_req AS (SELECT * FROM classed SEMI JOIN bar_requests USING (request_id)),
counts AS (
  SELECT c.request_id, c.class,
    (SELECT count(*) FROM bars b WHERE b.request_id = c.request_id) AS n_bars,
    (SELECT count_if(b."timestamp" IS NULL) FROM bars b WHERE b.request_id = c.request_id) AS n_untimed
  FROM classed c
),
outcome AS (
  SELECT r.request_id, r.ticker, r.exchange, k.class, k.n_bars, k.n_untimed, k.request_id IS NOT NULL AS has_body,
    coalesce(r.ticker, '') <> '' AND k.request_id IS NOT NULL AND k.class = 'ok' AND k.n_untimed = 0 AS ok
  FROM bar_requests r LEFT JOIN counts k USING (request_id)
),
rows AS (
  SELECT request_id, ticker, exchange, DATE '2024-01-21' AS start_date, DATE '2025-01-15' AS end_date,
    CASE WHEN ok THEN 'completed' ELSE 'failed' END AS status,
    CAST(CASE WHEN ok THEN n_bars ELSE 0 END AS BIGINT) AS records_fetched,
    CASE
      WHEN ok THEN NULL
      WHEN coalesce(ticker, '') = '' THEN 'API call failed, save operation skipped'
      WHEN NOT has_body THEN 'No reply landed for this request'
      WHEN class = 'api_error' THEN 'API call failed, save operation skipped'
      WHEN class = 'invalid_format' THEN 'Invalid API response format'
      WHEN class = 'no_price_data' THEN 'No price data found in API response'
      ELSE 'Bars were not stored: one of them has no readable time'
    END AS error_message,
    TIMESTAMPTZ '2025-01-15 00:00:00+00' AS started_at, TIMESTAMPTZ '2025-01-15 00:00:00+00' AS completed_at, TIMESTAMPTZ '2025-01-15 00:00:00+00' AS created_at
  FROM outcome
)
SELECT request_id, ticker, exchange, start_date, end_date, status, records_fetched, error_message,
  started_at, completed_at, created_at
FROM collection_runs
UNION ALL
SELECT * FROM rows ANTI JOIN collection_runs USING (request_id)
