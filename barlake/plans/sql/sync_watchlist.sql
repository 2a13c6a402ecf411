WITH l AS (SELECT DISTINCT ticker, exchange FROM watchlist),
j AS (
  SELECT coalesce(l.ticker, a.ticker) AS ticker, coalesce(l.exchange, a.exchange) AS exchange,
    l.ticker IS NOT NULL AS listed, a.ticker IS NOT NULL AS tracked,
    coalesce(a.is_active, false) AS active
  FROM l FULL JOIN tracked_assets a ON l.ticker = a.ticker AND l.exchange = a.exchange
)
SELECT ticker, exchange,
  CASE WHEN listed AND NOT tracked THEN 'inserted'
       WHEN listed AND NOT active THEN 'reactivated'
       WHEN listed THEN 'unchanged'
       ELSE 'deactivated' END AS action,
  listed AS is_active
FROM j WHERE listed OR active
