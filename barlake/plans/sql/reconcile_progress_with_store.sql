WITH s AS (
  SELECT ticker, exchange, year, month, count(*) AS c FROM stored_bars GROUP BY ticker, exchange, year, month
)
SELECT coalesce(p.ticker, s.ticker) AS ticker, coalesce(p.exchange, s.exchange) AS exchange,
  coalesce(p.year, s.year) AS year, coalesce(p.month, s.month) AS month,
  CAST(coalesce(s.c, 0) AS BIGINT) AS stored_rows, p.records_count,
  CASE WHEN p.ticker IS NOT NULL AND s.ticker IS NOT NULL THEN 'ok'
       WHEN p.ticker IS NOT NULL THEN 'missing_in_store' ELSE 'missing_in_ledger' END AS status
FROM month_progress p FULL JOIN s
  ON p.ticker = s.ticker AND p.exchange = s.exchange AND p.year = s.year AND p.month = s.month
