WITH last AS (
  SELECT ticker, exchange, max(completed_at) AS last_completed_at
  FROM collection_runs WHERE status = 'completed'
  GROUP BY ticker, exchange
),
active AS (
  SELECT ticker, exchange, CAST(coalesce(fetch_frequency_hours, 24) AS INTEGER) AS fetch_frequency_hours
  FROM tracked_assets WHERE is_active
),
j AS (
  SELECT a.ticker, a.exchange, a.fetch_frequency_hours, l.last_completed_at,
    l.last_completed_at + to_hours(a.fetch_frequency_hours) AS due_at
  FROM active a LEFT JOIN last l ON a.ticker = l.ticker AND a.exchange = l.exchange
)
SELECT ticker, exchange, fetch_frequency_hours, last_completed_at, due_at,
  coalesce(due_at <= TIMESTAMPTZ '2025-01-15 00:00:00+00', true) AS due
FROM j
