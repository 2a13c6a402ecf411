WITH due AS (
  SELECT p.* FROM month_progress p
  WHERE coalesce(p.archived, false) = false AND p.archive_attempts < 3
    AND p.local_file_path IS NOT NULL
    AND (2025 - p.year) * 12 + (1 - p.month) >= 1
    AND EXISTS (SELECT 1 FROM tracked_assets a
                WHERE a.ticker = p.ticker AND a.exchange = p.exchange AND a.is_active)
),
n AS (
  SELECT ticker, exchange, year, month, count(*) AS c FROM stored_bars
  GROUP BY ticker, exchange, year, month
)
SELECT d.ticker, d.exchange, d.year, d.month,
  coalesce(n.c, 0) > 0 AS success,
  coalesce(n.c, 0) > 0 AS archived,
  d.archive_attempts + 1 AS archive_attempts,
  TIMESTAMPTZ '2025-01-15 00:00:00+00' AS last_attempt_at,
  CASE WHEN coalesce(n.c, 0) > 0 THEN NULL
       ELSE 'The store holds no month at data/' || printf('%s/%s/%04d/%02d/%s_%s_%04d%02d.parquet', d.ticker, d.exchange, d.year, d.month, d.ticker, d.exchange, d.year, d.month) END AS archive_error,
  CAST(coalesce(n.c, 0) AS BIGINT) AS copied_rows
FROM due d LEFT JOIN n USING (ticker, exchange, year, month)
