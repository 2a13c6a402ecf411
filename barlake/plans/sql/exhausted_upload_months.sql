SELECT ticker, exchange, year, month, archive_attempts, last_attempt_at, archive_error
FROM month_progress
WHERE coalesce(archived, false) = false AND archive_attempts >= 3 AND local_file_path IS NOT NULL
