SELECT ticker, exchange, "timestamp", year AS folder_year, month AS folder_month,
  CAST(year("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS bar_year,
  CAST(month("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS bar_month
FROM stored_bars
WHERE year <> year("timestamp" AT TIME ZONE 'UTC') OR month <> month("timestamp" AT TIME ZONE 'UTC')
