WITH act AS (SELECT DISTINCT ticker, exchange FROM tracked_assets WHERE is_active),
p AS (
  SELECT m.*, act.ticker IS NOT NULL AS tracked_active,
    coalesce(m.archived, false) = false AND m.archive_attempts < 3 AND m.local_file_path IS NOT NULL
      AND act.ticker IS NOT NULL AS pending,
    coalesce(m.archived, false) = false AND m.archive_attempts >= 3 AND m.local_file_path IS NOT NULL AS exhausted
  FROM month_progress m LEFT JOIN act USING (ticker, exchange)
)
SELECT ticker, exchange, count(*) AS months, count_if(coalesce(archived, false)) AS archived,
  count_if(pending) AS pending,
  count_if(pending AND (2025 - year) * 12 + (1 - month) >= 1) AS due,
  count_if(exhausted) AS exhausted, count_if(local_file_path IS NULL) AS no_file,
  bool_or(tracked_active) AS tracked_active
FROM p GROUP BY ticker, exchange
