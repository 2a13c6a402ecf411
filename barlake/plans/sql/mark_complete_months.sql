WITH s AS (
  SELECT ticker, exchange, year, month,
    count(DISTINCT date_trunc('minute', "timestamp" AT TIME ZONE 'UTC')) AS n
  FROM stored_bars
  WHERE year("timestamp" AT TIME ZONE 'UTC') = year AND month("timestamp" AT TIME ZONE 'UTC') = month
  GROUP BY ticker, exchange, year, month
),
j AS (
  SELECT p.*,
    NOT coalesce(p.is_month_complete, false) AND (2025 - p.year) * 12 + (1 - p.month) >= 1 AS open_,
    coalesce(s.n, 0) = CASE WHEN p.month BETWEEN 1 AND 12 AND p.year BETWEEN 1 AND 9999
      THEN 1440 * day(last_day(make_date(p.year, p.month, 1))) END AS full_
  FROM month_progress p
  LEFT JOIN s ON p.ticker = s.ticker AND p.exchange = s.exchange AND p.year = s.year AND p.month = s.month
)
SELECT ticker, exchange, year, month, last_date_collected,
  CASE WHEN open_ THEN coalesce(full_, false) ELSE is_month_complete END AS is_month_complete,
  records_count, file_size_bytes, local_file_path, archive_key, archived, archive_attempts,
  last_attempt_at, archive_error, created_at,
  CASE WHEN open_ AND coalesce(full_, false) THEN TIMESTAMP '2025-01-15 00:00:00'
       ELSE updated_at AT TIME ZONE 'UTC' END AS updated_at
FROM j
