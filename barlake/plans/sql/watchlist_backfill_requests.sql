WITH first AS (
  SELECT ticker, start_date FROM watchlist
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY pos) = 1
),
series AS (
  SELECT DISTINCT ticker, exchange FROM tracked_assets WHERE is_active
),
j AS (
  SELECT s.ticker, s.exchange,
    CASE WHEN regexp_full_match(f.start_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
          AND substr(f.start_date, 1, 4) <> '0000'
         THEN try_strptime(f.start_date, '%Y-%m-%d') END AS given
  FROM series s LEFT JOIN first f ON s.ticker = f.ticker
),
issued AS (
  SELECT coalesce(max(m), 0) AS mx FROM (
    SELECT max(request_id) AS m FROM bar_requests
    UNION ALL SELECT max(request_id) FROM collection_runs
    UNION ALL SELECT max(request_id) FROM landed_bodies)
)
SELECT CAST((SELECT mx FROM issued) + row_number() OVER (ORDER BY ticker NULLS FIRST, exchange NULLS FIRST) AS BIGINT) AS request_id,
  ticker, exchange,
  coalesce(strftime(given, '%Y-%m-%d'), '2012-01-01') AS start_date,
  CAST(NULL AS VARCHAR) AS end_date,
  CAST(NULL AS VARCHAR) AS specific_date,
  CASE WHEN given IS NOT NULL THEN 'watchlist' ELSE 'default' END AS start_source
FROM j
