WITH n AS (
  SELECT ticker, exchange, year, month, count(*) AS c FROM stored_bars
  GROUP BY ticker, exchange, year, month
)
SELECT p.ticker, p.exchange, p.year, p.month, p.archive_attempts + 1 AS attempt_no,
  coalesce(n.c, 0) > 0 AS success,
  CAST(coalesce(n.c, 0) AS BIGINT) AS copied_rows,
  CASE WHEN coalesce(n.c, 0) > 0 THEN NULL
       ELSE 'The store holds no month at data/' || printf('%s/%s/%04d/%02d/%s_%s_%04d%02d.parquet', p.ticker, p.exchange, p.year, p.month, p.ticker, p.exchange, p.year, p.month) END AS error,
  TIMESTAMPTZ '2025-01-15 00:00:00+00' AS attempted_at
FROM month_progress p LEFT JOIN n USING (ticker, exchange, year, month)
