SELECT p.ticker, p.exchange, p.year, p.month, p.local_file_path, p.archive_key,
  p.archive_attempts, p.archive_error
FROM month_progress p
WHERE coalesce(p.archived, false) = false AND p.archive_attempts < 3 AND p.local_file_path IS NOT NULL
  AND EXISTS (SELECT 1 FROM tracked_assets a
              WHERE a.ticker = p.ticker AND a.exchange = p.exchange AND a.is_active)
