WITH m AS (
  SELECT DISTINCT ticker, exchange, year, month, date_trunc('minute', "timestamp" AT TIME ZONE 'UTC') AS minute
  FROM stored_bars
),
s AS (
  SELECT *, lag(minute) OVER (PARTITION BY ticker, exchange, year, month ORDER BY minute) AS prev FROM m
)
SELECT ticker, exchange, year, month,
  timezone('UTC', prev + INTERVAL 1 MINUTE) AS gap_start,
  timezone('UTC', minute - INTERVAL 1 MINUTE) AS gap_end,
  CAST(date_diff('minute', prev, minute) - 1 AS BIGINT) AS missing_minutes
FROM s
WHERE prev IS NOT NULL AND date_diff('minute', prev, minute) > 1
