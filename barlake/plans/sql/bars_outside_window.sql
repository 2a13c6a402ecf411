WITH texts AS (
  SELECT DISTINCT t AS text FROM (
    SELECT start_date AS t FROM bar_requests UNION ALL
    SELECT end_date FROM bar_requests UNION ALL
    SELECT specific_date FROM bar_requests) WHERE t IS NOT NULL
),
parts AS (
  SELECT text,
    regexp_full_match(text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AS shaped
  FROM texts
),
nums AS (
  SELECT text, shaped,
    CASE WHEN shaped THEN CAST(split_part(text, '-', 1) AS INTEGER) END AS y,
    CASE WHEN shaped THEN CAST(split_part(text, '-', 2) AS INTEGER) END AS m,
    CASE WHEN shaped THEN CAST(split_part(text, '-', 3) AS INTEGER) END AS d
  FROM parts
),
judged AS (
  SELECT text,
    coalesce(shaped AND y >= 1 AND m BETWEEN 1 AND 12 AND d >= 1
      AND d <= CASE WHEN m BETWEEN 1 AND 12 AND y >= 1 THEN day(last_day(make_date(y, CASE WHEN m BETWEEN 1 AND 12 THEN m ELSE 1 END, 1))) END, false) AS is_valid,
    y, m, d
  FROM nums
),
dates AS (
  SELECT text, is_valid, CASE WHEN is_valid THEN make_date(y, m, d) END AS value FROM judged
),
req AS (
  SELECT r.*,
    coalesce(r.specific_date, '') <> '' AS has_sp,
    coalesce(r.start_date, '') <> '' AS has_s,
    coalesce(r.end_date, '') <> '' AS has_e,
    sp.is_valid AS sp_ok, s.is_valid AS s_ok, e.is_valid AS e_ok,
    sp.value AS sp_v, s.value AS s_v, e.value AS e_v
  FROM bar_requests r
  LEFT JOIN dates sp ON sp.text = r.specific_date
  LEFT JOIN dates s ON s.text = r.start_date
  LEFT JOIN dates e ON e.text = r.end_date
),
checked AS (
  SELECT *,
    CASE
      WHEN coalesce(ticker, '') = '' THEN 'Ticker symbol is required'
      WHEN has_sp AND NOT sp_ok THEN 'Invalid date format: ' || specific_date || '. Use YYYY-MM-DD format'
      WHEN NOT has_sp AND has_s AND NOT s_ok THEN 'Invalid date format: ' || start_date || '. Use YYYY-MM-DD format'
      WHEN NOT has_sp AND has_e AND NOT e_ok THEN 'Invalid date format: ' || end_date || '. Use YYYY-MM-DD format'
      WHEN NOT has_sp AND has_s AND has_e AND s_v > e_v THEN 'Start date must be before or equal to end date'
    END AS error
  FROM req
),
windows AS (
  SELECT request_id,
    CASE WHEN has_sp THEN sp_v WHEN has_s THEN s_v END AS window_start,
    CASE WHEN NOT has_sp AND has_e THEN e_v END AS window_end
  FROM checked WHERE error IS NULL
),
latest AS (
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
)
SELECT a.request_id, a.pos, a."timestamp", w.window_start, w.window_end
FROM accepted a JOIN windows w USING (request_id)
WHERE (w.window_start IS NOT NULL AND CAST(a."timestamp" AT TIME ZONE 'UTC' AS DATE) < w.window_start)
   OR (w.window_end IS NOT NULL AND CAST(a."timestamp" AT TIME ZONE 'UTC' AS DATE) > w.window_end)
