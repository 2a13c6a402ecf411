WITH issued AS (
  SELECT coalesce(max(m), 0) AS mx FROM (
    SELECT max(request_id) AS m FROM bar_requests
    UNION ALL SELECT max(request_id) FROM collection_runs
    UNION ALL SELECT max(request_id) FROM landed_bodies)
), wanted AS (
  SELECT a.ticker, a.exchange, CAST(d.day AS DATE) AS day
  FROM (SELECT DISTINCT ticker, exchange FROM tracked_assets WHERE is_active) a,
    (SELECT unnest(generate_series(DATE '2012-01-01', DATE '2025-01-15', INTERVAL 1 DAY)) AS day) d
), missing AS (
  SELECT * FROM wanted w WHERE NOT EXISTS (
    SELECT 1 FROM collection_runs r
    WHERE r.ticker = w.ticker AND r.exchange = w.exchange AND r.status = 'completed'
      AND r.start_date <= w.day AND w.day <= r.end_date AND CAST(r.started_at AS DATE) > w.day)
), numbered AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY ticker, exchange ORDER BY day) AS INTEGER) AS stretch FROM missing
), stretches AS (
  SELECT ticker, exchange, strftime(min(day), '%Y-%m-%d') AS start_date, strftime(max(day), '%Y-%m-%d') AS end_date
  FROM numbered GROUP BY ticker, exchange, stretch
)
SELECT CAST((SELECT mx FROM issued) + row_number() OVER (ORDER BY ticker, exchange, start_date) AS BIGINT) AS request_id,
  ticker, exchange, start_date, end_date, CAST(NULL AS VARCHAR) AS specific_date
FROM stretches
