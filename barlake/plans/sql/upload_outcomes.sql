WITH a AS (
  SELECT DISTINCT ticker, exchange, year, month, attempt_no, success, error, attempted_at
  FROM upload_attempts WHERE attempt_no <= 3
)
SELECT ticker, exchange, year, month,
  CAST(min(attempt_no) FILTER (WHERE success) AS INTEGER) AS first_success,
  CAST(max(attempt_no) AS INTEGER) AS tries,
  CASE WHEN bool_or(success) THEN 'archived' WHEN bool_or(attempt_no = 3) THEN 'exhausted'
       ELSE 'retry' END AS outcome,
  CASE WHEN bool_or(success) THEN NULL
       ELSE first(error ORDER BY attempt_no DESC, attempted_at DESC) END AS last_error
FROM a GROUP BY ticker, exchange, year, month
