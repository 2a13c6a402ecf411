WITH issued AS (
  SELECT coalesce(max(m), 0) AS mx FROM (
    SELECT max(request_id) AS m FROM bar_requests
    UNION ALL SELECT max(request_id) FROM collection_runs
    UNION ALL SELECT max(request_id) FROM landed_bodies)
)
SELECT CAST((SELECT mx FROM issued) + row_number() OVER (ORDER BY ticker NULLS FIRST, exchange NULLS FIRST) AS BIGINT) AS request_id,
  ticker, exchange,
  '2012-01-01' AS start_date,
  CAST(NULL AS VARCHAR) AS end_date,
  CAST(NULL AS VARCHAR) AS specific_date
FROM tracked_assets WHERE is_active
