WITH counted AS (
  SELECT ticker, exchange, "year", "month", timestamp, open, high, low, close, volume, "volumeNotional", "tradesDone",
    sum(s) AS s, sum(a) AS a
  FROM (SELECT *, 1 AS s, 0 AS a FROM stored_bars UNION ALL BY NAME SELECT *, 0 AS s, 1 AS a FROM archived_bars)
  GROUP BY ALL
), months AS (
  SELECT ticker, exchange, "year", "month", CAST(sum(s) AS BIGINT) AS store_rows, CAST(sum(a) AS BIGINT) AS archive_rows,
    bool_and(s = a) AS equal
  FROM counted GROUP BY ALL
)
SELECT ticker, exchange, "year", "month", store_rows, archive_rows,
  CASE WHEN store_rows = 0 THEN 'archive_only' WHEN archive_rows = 0 THEN 'copied' WHEN equal THEN 'unchanged' ELSE 'replaced' END AS action,
  CASE WHEN equal OR store_rows = 0 THEN 0 ELSE store_rows END AS rows_copied
FROM months
