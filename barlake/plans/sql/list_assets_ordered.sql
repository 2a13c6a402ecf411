SELECT CAST(row_number() OVER (ORDER BY ticker, exchange) AS INTEGER) AS rank,
  ticker, exchange, is_active, created_at
FROM tracked_assets
