WITH k AS (SELECT DISTINCT ticker, exchange FROM watchlist)
SELECT a.ticker, a.exchange,
  CASE WHEN k.ticker IS NOT NULL THEN true ELSE a.is_active END AS is_active,
  a.fetch_frequency_hours, a.created_at,
  CASE WHEN k.ticker IS NOT NULL THEN TIMESTAMPTZ '2025-01-15 00:00:00+00' ELSE a.updated_at END AS updated_at,
  k.ticker IS NOT NULL AS matched
FROM tracked_assets a LEFT JOIN k USING (ticker, exchange)
