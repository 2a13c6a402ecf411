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
env AS (
  SELECT request_id, unnest(json_extract(body, '$[*]')) AS e,
    unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i
  FROM classed WHERE class = 'ok' AND json_array_length(body) >= 2
)
SELECT request_id, count(*) AS envelopes,
  CAST(sum(CASE WHEN i > 0 AND json_type(e) = 'OBJECT' AND json_type(e, '$.priceData') = 'ARRAY'
           THEN json_array_length(e, '$.priceData') ELSE 0 END) AS BIGINT) AS ignored_bars
FROM env GROUP BY request_id
