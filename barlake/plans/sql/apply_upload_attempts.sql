WITH a AS (SELECT DISTINCT ticker, exchange, year, month, attempt_no, success, error, attempted_at
      FROM upload_attempts),
last AS (
  SELECT ticker, exchange, year, month, count(*) OVER (PARTITION BY ticker, exchange, year, month) AS n,
    attempt_no, success, error, attempted_at
  FROM a
  QUALIFY row_number() OVER (PARTITION BY ticker, exchange, year, month
                             ORDER BY attempted_at DESC, attempt_no DESC) = 1
)
SELECT p.ticker, p.exchange, p.year, p.month,
  CASE WHEN l.n IS NULL THEN p.archived ELSE l.success END AS archived,
  CASE WHEN l.n IS NULL THEN p.archive_attempts ELSE CAST(p.archive_attempts + l.n AS INTEGER) END AS archive_attempts,
  CASE WHEN l.n IS NULL THEN p.last_attempt_at ELSE l.attempted_at END AS last_attempt_at,
  CASE WHEN l.n IS NULL THEN p.archive_error WHEN l.success THEN NULL ELSE l.error END AS archive_error,
  CASE WHEN l.n IS NULL THEN p.updated_at ELSE l.attempted_at END AS updated_at
FROM month_progress p LEFT JOIN last l USING (ticker, exchange, year, month)
