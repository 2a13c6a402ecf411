WITH m AS (
  SELECT ticker, exchange, year, month, date_trunc('minute', "timestamp" AT TIME ZONE 'UTC') AS minute
  FROM stored_bars
),
s AS (
  SELECT *, lag(minute) OVER (PARTITION BY ticker, exchange, year, month ORDER BY minute) AS prev FROM m
),
gaps AS (
  SELECT ticker, exchange, year, month,
    prev + INTERVAL 1 MINUTE AS gap_start,
    minute - INTERVAL 1 MINUTE AS gap_end,
    date_diff('minute', prev, minute) - 1 AS missing
  FROM s
  WHERE prev IS NOT NULL AND date_diff('minute', prev, minute) > 1
    AND (ticker, exchange) IN (SELECT (ticker, exchange) FROM tracked_assets WHERE is_active)
),
days AS (
  SELECT *, CAST(gap_start AS DATE) AS first_day, CAST(gap_end AS DATE) AS last_day_,
    lag(CAST(gap_end AS DATE)) OVER (PARTITION BY ticker, exchange, year, month ORDER BY gap_start) AS prev_last
  FROM gaps
),
opened AS (
  SELECT *, sum(CASE WHEN prev_last IS NULL OR first_day > prev_last + 1 THEN 1 ELSE 0 END)
    OVER (PARTITION BY ticker, exchange, year, month ORDER BY gap_start
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS span
  FROM days
),
spans AS (
  SELECT ticker, exchange, year, month, min(first_day) AS d0, max(last_day_) AS d1,
    count(*) AS gaps, sum(missing) AS missing_minutes
  FROM opened GROUP BY ticker, exchange, year, month, span
),
issued AS (
  SELECT coalesce(max(m), 0) AS mx FROM (
    SELECT max(request_id) AS m FROM bar_requests
    UNION ALL SELECT max(request_id) FROM collection_runs
    UNION ALL SELECT max(request_id) FROM landed_bodies)
)
SELECT CAST((SELECT mx FROM issued) + row_number() OVER (ORDER BY ticker NULLS FIRST, exchange NULLS FIRST, d0 NULLS FIRST, year NULLS FIRST, month NULLS FIRST) AS BIGINT) AS request_id,
  ticker, exchange,
  strftime(d0, '%Y-%m-%d') AS start_date,
  strftime(d1, '%Y-%m-%d') AS end_date,
  CAST(NULL AS VARCHAR) AS specific_date,
  CAST(gaps AS BIGINT) AS gaps,
  CAST(missing_minutes AS BIGINT) AS missing_minutes
FROM spans
