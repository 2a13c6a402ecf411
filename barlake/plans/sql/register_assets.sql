WITH new AS (
  SELECT DISTINCT ticker, exchange FROM bar_requests WHERE ticker IS NOT NULL
)
SELECT ticker, exchange, is_active, fetch_frequency_hours, created_at, updated_at FROM tracked_assets
UNION ALL
SELECT ticker, exchange, true, 24, TIMESTAMPTZ '2025-01-15 00:00:00+00', TIMESTAMPTZ '2025-01-15 00:00:00+00'
FROM new ANTI JOIN tracked_assets USING (ticker, exchange)
