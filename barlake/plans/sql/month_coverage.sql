SELECT ticker, exchange, year, month,
  count(DISTINCT "timestamp") AS distinct_minutes,
  CAST(1440 * day(last_day(make_date(year, month, 1))) AS BIGINT) AS minutes_in_month,
  count(DISTINCT "timestamp") / (1440.0 * day(last_day(make_date(year, month, 1)))) AS coverage,
  count(DISTINCT "timestamp") = 1440 * day(last_day(make_date(year, month, 1))) AS complete,
  min("timestamp") AS first_bar, max("timestamp") AS last_bar
FROM stored_bars GROUP BY ticker, exchange, year, month
