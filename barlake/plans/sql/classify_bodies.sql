WITH classed AS (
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
  FROM landed_bodies
)
SELECT request_id, landed_at, class FROM classed
