WITH counted AS (
  SELECT ticker, exchange, "year", "month", timestamp, open, high, low, close, volume, "volumeNotional", "tradesDone",
    sum(s) AS s, sum(a) AS a
  FROM (SELECT *, 1 AS s, 0 AS a FROM stored_bars UNION ALL BY NAME SELECT *, 0 AS s, 1 AS a FROM archived_bars)
  GROUP BY ALL
), months AS (
  SELECT ticker, exchange, "year", "month", sum(s) AS s, sum(a) AS a, bool_and(s = a) AS equal,
    max(timestamp) FILTER (s > 0) AS last_stored, max(timestamp) AS last_bar,
    printf('%s/%s/%04d/%02d/%s_%s_%04d%02d.parquet', ticker, exchange, "year", "month", ticker, exchange, "year", "month") AS key
  FROM counted GROUP BY ticker, exchange, "year", "month"
)
SELECT ticker, exchange, "year", "month", CAST(coalesce(last_stored, last_bar) AS DATE) AS last_date_collected,
  false AS is_month_complete, CAST(CASE WHEN s > 0 THEN s ELSE a END AS BIGINT) AS records_count,
  CASE WHEN s > 0 THEN 'data/' || key END AS local_file_path, key AS archive_key, equal OR s = 0 AS archived,
  0 AS archive_attempts, CAST(NULL AS TIMESTAMP) AS last_attempt_at, CAST(NULL AS VARCHAR) AS archive_error,
  TIMESTAMP '2025-01-15 00:00:00' AS created_at, TIMESTAMP '2025-01-15 00:00:00' AS updated_at
FROM months
