SELECT s.ticker, s.exchange, count(DISTINCT (s.year, s.month)) AS months, count(*) AS rows,
  min(s."timestamp") AS first_bar, max(s."timestamp") AS last_bar
FROM stored_bars s ANTI JOIN tracked_assets a ON s.ticker = a.ticker AND s.exchange = a.exchange
GROUP BY s.ticker, s.exchange
